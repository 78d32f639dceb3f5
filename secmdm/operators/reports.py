"""Curated incident reports over the gold tables.

Each report filters a gold table to a date range, keeps its columns and sorts.  Ranges are
parameters with the incident-period defaults; bounds are inclusive.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secmdm.functions.calendar import in_range
from secmdm.operators.quality import K

INCIDENT_VENDORS = ("bloomberg", "moody's", "internal-mdm")


ALL_REPORTS_COLUMNS = (
    "report", "date", "week_start", "region", "sub_product", "identifier_conflict_events", "duplicate_candidates", "adr_etf_mapping_issues",
    "weekly_identifier_conflicts", "weekly_duplicate_candidates", "weekly_mapping_issues", "lineage_completeness_pct",
    "misclassified_exposure_usd", "running_total_misclassified_usd", "change_date", "vendor", "change_type", "scope_region", "module", "notes", "error_codes",
)

#: The days that the daily reports show unless told otherwise.
REPORT_START, REPORT_END = date(2025, 8, 15), date(2025, 9, 15)


def report_daily_conflicts(daily: DataFrame, spine: DataFrame, start: date = REPORT_START,
                           end: date = REPORT_END) -> DataFrame:
    """Daily quality rows on the calendar between start and end, sorted by the daily key."""
    on_cal = daily.join(F.broadcast(spine.select("date")), "date", "inner")
    return on_cal.where(in_range("date", start, end)).select(
        *K, "identifier_conflict_events", "duplicate_candidates", "adr_etf_mapping_issues"
    ).orderBy(*K)


def report_weekly_mix(weekly: DataFrame, start: date = date(2025, 8, 18), end: date = date(2025, 9, 15)) -> DataFrame:
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    return weekly.where(F.col("week_start").between(lo, hi)).orderBy("week_start", "region", "sub_product")


def report_lineage_trend(lineage: DataFrame, start: date = date(2025, 8, 15), end: date = date(2025, 9, 15)) -> DataFrame:
    return lineage.where(in_range("date", start, end)).orderBy(*K)


def report_vendor_changes(changes: DataFrame, vendors: tuple[str, ...] = INCIDENT_VENDORS, scope: str = "Emea",
                          start: str = "2025-08-15T00:00:00Z", end: str = "2025-09-15T00:00:00Z") -> DataFrame:
    """EMEA-scoped changes of the incident vendors between two instants, by time.

    The scope compares exactly, so global changes are left out; see
    ``report_vendor_changes_any_scope`` for the case-blind variant with global changes.
    """
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    return changes.where(
        F.col("vendor").isin(*vendors) & (F.col("scope_region") == scope) & F.col("change_date").between(lo, hi)
    ).orderBy("change_date")


def all_reports(daily: DataFrame, weekly: DataFrame, lineage: DataFrame, changes: DataFrame, impact: DataFrame,
                cumulative: DataFrame, spine: DataFrame) -> DataFrame:
    """Six incident reports in one table, from the gold tables: by report, then in each report's own order.

    ``report`` names the report; columns that a report lacks are NULL.
    """
    parts = {
        "report_daily_conflicts": report_daily_conflicts(daily, spine), "report_weekly_mix": report_weekly_mix(weekly),
        "report_lineage_trend": report_lineage_trend(lineage), "report_vendor_changes": report_vendor_changes(changes),
        "report_daily_exposure": report_daily_exposure(impact), "report_cumulative_exposure": report_cumulative_exposure(cumulative),
    }
    named = [rows.withColumn("report", F.lit(name)) for name, rows in parts.items()]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
    return together.select(*ALL_REPORTS_COLUMNS).orderBy("report", "date", "week_start", "change_date", "region", "sub_product")


def report_vendor_changes_any_scope(changes: DataFrame, vendors: tuple[str, ...] = INCIDENT_VENDORS,
                                    scopes: tuple[str, ...] = ("EMEA", "GLOBAL"),
                                    start: date = date(2025, 8, 15), end: date = date(2025, 9, 15)) -> DataFrame:
    """Incident changes with scope compared without case, global included, whole days."""
    return changes.where(
        F.col("vendor").isin(*vendors)
        & F.upper(F.col("scope_region")).isin(*scopes)
        & in_range(F.to_date("change_date"), start, end)
    ).orderBy("change_date")


def report_daily_exposure(impact: DataFrame, start: date = date(2025, 8, 20), end: date = date(2025, 9, 12)) -> DataFrame:
    return impact.where(in_range("date", start, end)).orderBy(*K)


def report_cumulative_exposure(cumulative: DataFrame, start: date = date(2025, 8, 1),
                               end: date = date(2025, 9, 30)) -> DataFrame:
    """Running totals filtered after accumulation, so a value includes earlier dates."""
    return cumulative.where(in_range("date", start, end)).orderBy(*K)


def report_steward_overrides(comments: DataFrame, master: DataFrame, region: str = "EMEA",
                             start: date = date(2025, 8, 20), end: date = date(2025, 9, 12)) -> DataFrame:
    """Comments in the window on master records of a region, once per delivery of the record.

    The comment side is filtered before the join, and the join is on the record key, which
    adaptive execution can split when one record has many deliveries.
    """
    c = comments.where(in_range("date", start, end) & F.col("source_record_hash").isNotNull()).select(
        F.col("date").alias("_comment_date"), "source_record_hash", "comment_id", "attribute_name", "old_value",
        "new_value", "user_id", "approval_status", "reason_code",
    )
    m = master.where((F.col("region") == region) & F.col("source_record_hash").isNotNull()).select(
        "source_record_hash", "date", "region", "sub_product"
    )
    joined = c.join(m, "source_record_hash", "inner")
    return joined.orderBy("_comment_date", "comment_id").select(
        "date", "region", "comment_id", "attribute_name", "old_value", "new_value", "user_id",
        "approval_status", "reason_code", "sub_product",
    )


def gold_vendor_changes(changes: DataFrame) -> DataFrame:
    """Presentation copy of the silver change log with the time named ``change_date``."""
    return changes.select(
        F.col("change_time").alias("change_date"), "vendor", "change_type", "scope_region", "module", "notes",
        "error_codes",
    )


# Reference SQL (DuckDB dialect) for the presentation change log.

GOLD_VENDOR_CHANGES_SQL = f"""
WITH s AS (FROM silver_vendor_change_log)
SELECT change_time AS change_date, vendor, change_type, scope_region, module, notes, error_codes FROM s
"""
