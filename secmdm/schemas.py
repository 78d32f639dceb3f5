"""Declared schemas of the raw tables and the names of every table the pipeline writes."""

from __future__ import annotations

from pyspark.sql import types as T

S, B, D = T.StringType(), T.BooleanType(), T.DoubleType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_security_master_ingest": _schema(
        ("ingest_id", S), ("ingest_time", S), ("vendor", S), ("symbol", S), ("cusip", S),
        ("isin", S), ("sedol", S), ("bloomberg_ticker", S), ("issuer_name", S),
        ("share_class", S), ("is_adr", B), ("is_etf", B), ("sector_code", S), ("region", S),
        ("source_record_hash", S),
    ),
    "raw_etf_constituents": _schema(
        ("constituent_id", S), ("etf_isin", S), ("constituent_isin", S),
        ("effective_date", S), ("weight", D), ("vendor", S), ("region", S),
    ),
    "raw_vendor_change_log": _schema(
        ("change_id", S), ("vendor", S), ("change_date", S), ("change_type", S),
        ("scope_region", S), ("module", S), ("notes", S),
    ),
    "raw_steward_commentary": _schema(
        ("comment_id", S), ("source_record_hash", S), ("attribute_name", S), ("old_value", S),
        ("new_value", S), ("user_id", S), ("approval_status", S), ("comment_time", S),
        ("region", S), ("reason_code", S),
    ),
    "raw_holdings_report": _schema(
        ("portfolio_id", S), ("date", S), ("region", S), ("sector_code", S),
        ("exposure_usd", D), ("golden_resolved", B), ("sub_product", S),
    ),
    "raw_position_report": _schema(
        ("position_id", T.LongType()), ("portfolio_id", S), ("date", S), ("sector_code", S),
        ("sub_product", S), ("isin", S), ("source_record_hash", S), ("exposure_usd", D),
    ),
}

# The time column of each raw table that the pipeline refreshes, as ISO text.
RAW_TIME_COLUMNS: dict[str, str] = {
    "raw_security_master_ingest": "ingest_time",
    "raw_etf_constituents": "effective_date",
    "raw_vendor_change_log": "change_date",
    "raw_steward_commentary": "comment_time",
    "raw_holdings_report": "date",
}

RAW_TABLES = tuple(RAW_TIME_COLUMNS)

SILVER_TABLES = (
    "silver_security_master_ingest",
    "silver_etf_constituents",
    "silver_vendor_change_log",
    "silver_steward_commentary",
    "silver_holdings_report",
)

GOLD_TABLES = (
    "gold_date_spine",
    "gold_master_quality_timeseries",
    "gold_master_quality_weekly",
    "gold_lineage_completeness_timeseries",
    "gold_vendor_change_log",
    "gold_exposure_impact",
    "gold_exposure_impact_cumulative",
    "gold_security_master_summary",
    "gold_open_identifier_conflicts_latest",
    "gold_global_filters_bridge",
)

# Descriptions attached to each written table.
TABLE_COMMENTS: dict[str, str] = {
    "raw_security_master_ingest": "Vendor deliveries of security master records, as received.",
    "raw_etf_constituents": "Fund constituents per effective date, as delivered.",
    "raw_vendor_change_log": "Logged vendor and matching-rule changes, as delivered.",
    "raw_steward_commentary": "Data-steward comments on vendor records, as delivered.",
    "raw_holdings_report": "Daily portfolio exposure per sector and sub-product, as delivered.",
    "silver_security_master_ingest": "Standardised vendor deliveries with calendar fields, conflict and ADR mapping flags and sub-product.",
    "silver_etf_constituents": "Standardised fund constituents with effective date and week.",
    "silver_vendor_change_log": "Standardised change log with typed time and extracted error codes.",
    "silver_steward_commentary": "Standardised steward comments with typed time and approval flag.",
    "silver_holdings_report": "Standardised daily holdings with region, sector and sub-product enums.",
    "gold_date_spine": "Reporting calendar with day of week, weekend flag, week and month.",
    "gold_master_quality_timeseries": "Daily identifier conflicts, duplicate candidates and mapping issues per region and sub-product.",
    "gold_master_quality_weekly": "Weekly sums of the daily master-quality measures.",
    "gold_lineage_completeness_timeseries": "Dense daily percentage of records with lineage per region and sub-product.",
    "gold_vendor_change_log": "Presentation copy of the standardised change log.",
    "gold_exposure_impact": "Daily misclassified exposure in dollars per region and sub-product.",
    "gold_exposure_impact_cumulative": "Running total of misclassified exposure per region and sub-product.",
    "gold_security_master_summary": "Distinct vendor records and conflicted issuer/class pairs of the last 30 days.",
    "gold_open_identifier_conflicts_latest": "Identifier conflict rows on the latest date.",
    "gold_global_filters_bridge": "Value counts that feed the dashboard filters.",
    "golden_records": "One consolidated record per resolved security.",
    "golden_record_history": "Every golden value of each security with the days from and to which it held.",
    "repaired_security_master": "Vendor deliveries with the identifiers of their security's golden record.",
    "published_golden_master": "Golden records with steward overrides, under ids that survive reloads.",
    "entity_crosswalk": "Vendor records with their resolved security, main vendor and delivery times.",
}
