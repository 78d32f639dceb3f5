"""Runnable jobs: each takes a Spark session and the folder holding the raw tables.

A job reads the raw feeds with their declared schemas, runs the operators and returns the
result as a DataFrame.  Jobs that build one of the pipeline's named tables also publish it
(replace the table, re-attach its description) in the ``security_master`` namespace and
return the table as written.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secmdm.functions.calendar import in_range
from secmdm.functions.cleanse import changelog_vendor
from secmdm.operators import entities, exposure, history, incident, kpis, lineage, positions, profile, publication, quality, reports, sampling, silver, stewards
from secmdm.plans import pipeline
from secmdm.plans.feeds import Feeds
from secmdm.schemas import RAW_TABLES
from secmdm.session import checkpoint_root, scratch_path
from secmdm.sources import catalog, validate
from secmdm.sources import raw as raw_sources
from secmdm.sources.catalog import DEFAULT_DATABASE, replace_table


def _publish(f: Feeds, df: DataFrame, name: str) -> DataFrame:
    return f.spark.table(replace_table(df, DEFAULT_DATABASE, name))


# Silver layer -------------------------------------------------------------------------------

def build_silver_security_master(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return _publish(f, f.master, "silver_security_master_ingest")


def build_silver_etf_constituents(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return _publish(f, f.constituents, "silver_etf_constituents")


def build_silver_vendor_change_log(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return _publish(f, f.changes, "silver_vendor_change_log")


def build_silver_steward_commentary(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return _publish(f, f.comments, "silver_steward_commentary")


def build_silver_holdings(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return _publish(f, f.holdings, "silver_holdings_report")


# Gold layer ---------------------------------------------------------------------------------

def build_quality_daily(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return _publish(f, f.daily, "gold_master_quality_timeseries")


def build_quality_weekly(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return _publish(f, quality.quality_weekly(f.daily), "gold_master_quality_weekly")


def build_lineage_completeness(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    out = lineage.lineage_completeness(f.master, f.comments, f.rules)
    return _publish(f, out, "gold_lineage_completeness_timeseries")


def build_lineage_completeness_by_record(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return lineage.lineage_completeness(f.master, f.comments, f.rules, denominator="records")


def build_gold_vendor_changes(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return _publish(f, f.gold_changes, "gold_vendor_change_log")


def build_exposure_impact(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return _publish(f, f.impact, "gold_exposure_impact")


def build_exposure_cumulative(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return _publish(f, exposure.exposure_cumulative(f.impact), "gold_exposure_impact_cumulative")


def build_master_summary(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return _publish(f, kpis.master_summary(f.master, f.rules), "gold_security_master_summary")


def build_open_conflicts_latest(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return _publish(f, kpis.open_conflicts_latest(f.master), "gold_open_identifier_conflicts_latest")


def build_filter_values(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return _publish(f, kpis.filter_values(f.master, f.holdings), "gold_global_filters_bridge")


def build_quality_daily_discordant(spark: SparkSession, base: str) -> DataFrame:
    return quality.quality_daily_discordant(Feeds(spark, base).master)


def identifier_discordance(spark: SparkSession, base: str) -> DataFrame:
    return quality.identifier_discordance(Feeds(spark, base).master)


def conflict_resolution_latency(spark: SparkSession, base: str) -> DataFrame:
    return quality.conflict_resolution_latency(Feeds(spark, base).master)


# Reports ------------------------------------------------------------------------------------

def report_daily_conflicts(spark: SparkSession, base: str, start: date = reports.REPORT_START,
                           end: date = reports.REPORT_END) -> DataFrame:
    f = Feeds(spark, base)
    # All daily measures stay within a date, so only the reported days are standardised further.
    rows = silver.master_rows(f.raw_master, f.rules).where(in_range("date", start, end))
    return reports.report_daily_conflicts(quality.quality_daily(silver.with_combo_counts(rows)), f.spine, start, end)


def report_weekly_mix(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return reports.report_weekly_mix(quality.quality_weekly(f.daily))


def report_lineage_trend(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return reports.report_lineage_trend(lineage.lineage_completeness(f.master, f.comments, f.rules))


def report_vendor_changes(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_vendor_changes(Feeds(spark, base).gold_changes)


def report_vendor_changes_any_scope(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_vendor_changes_any_scope(Feeds(spark, base).gold_changes)


def report_daily_exposure(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_daily_exposure(Feeds(spark, base).impact)


def report_cumulative_exposure(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return reports.report_cumulative_exposure(exposure.exposure_cumulative(f.impact))


def report_steward_overrides(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return reports.report_steward_overrides(f.comments, f.master)


# Exposure analysis --------------------------------------------------------------------------

def exposure_impact_by_sector(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return exposure.exposure_impact_by_sector(f.holdings, f.rules)


def exposure_materiality(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return exposure.exposure_materiality(exposure.exposure_impact_by_sector(f.holdings, f.rules), rules=f.rules)


def exposure_impact_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return exposure.exposure_impact_deduplicated(f.holdings, f.rules)


# Approximate KPIs ---------------------------------------------------------------------------

def approx_total_securities(spark: SparkSession, base: str) -> DataFrame:
    return kpis.approx_total_securities(Feeds(spark, base).master)


def approx_daily_distinct_records(spark: SparkSession, base: str) -> DataFrame:
    return kpis.approx_daily_distinct_records(Feeds(spark, base).master)


def approx_exposure_quantiles(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return kpis.approx_exposure_quantiles(f.holdings, f.rules)


def approx_top_issuers(spark: SparkSession, base: str) -> DataFrame:
    return kpis.top_issuers(Feeds(spark, base).master)


# Incident analysis --------------------------------------------------------------------------

def spike_vs_baseline(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return incident.spike_vs_baseline(f.daily, rules=f.rules)


def contribution_ranking(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return incident.contribution_ranking(f.daily, f.rules.incident_start, f.rules.incident_end)


def change_window_means(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return incident.change_window_means(f.gold_changes, f.daily, rules=f.rules)


def change_conflict_lag_correlation(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return incident.change_conflict_lag_correlation(f.gold_changes, f.daily, rules=f.rules)


def daily_quality_with_changes(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return incident.daily_quality_with_changes(f.daily, f.gold_changes, f.rules)


def vendor_scope_error_codes(spark: SparkSession, base: str) -> DataFrame:
    return incident.vendor_scope_error_codes(Feeds(spark, base).changes)


def error_code_trail(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return incident.error_code_trail(f.changes, f.comments)


def steward_override_summary(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return incident.steward_override_summary(f.comments, f.rules.incident_start, f.rules.incident_end)


# Profiles and integrity checks --------------------------------------------------------------

def period_volume(spark: SparkSession, base: str) -> DataFrame:
    return profile.period_volume(Feeds(spark, base).raw_master)


def segment_share(spark: SparkSession, base: str) -> DataFrame:
    return profile.segment_share(Feeds(spark, base).comments)


def period_resolved_rate(spark: SparkSession, base: str) -> DataFrame:
    return profile.period_resolved_rate(Feeds(spark, base).holdings)


def fk_coverage(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return profile.fk_coverage(f.constituents, f.comments, f.master)


def etf_basket_profile(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return profile.etf_basket_profile(f.constituents, f.master)


def etf_link_multiplicity(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return profile.etf_link_multiplicity(f.constituents, f.master)


def vendor_mix_daily(spark: SparkSession, base: str) -> DataFrame:
    return profile.vendor_mix_daily(Feeds(spark, base).master)


def adr_ticker_suffix_audit(spark: SparkSession, base: str) -> DataFrame:
    return profile.adr_ticker_suffix_audit(Feeds(spark, base).master)


def apply_global_filters(spark: SparkSession, base: str) -> DataFrame:
    return profile.apply_filters(Feeds(spark, base).holdings).select(
        "portfolio_id", "date", "region", "sector_code", "exposure_usd", "golden_resolved", "sub_product"
    )


def sector_changes(spark: SparkSession, base: str) -> DataFrame:
    return profile.sector_changes(Feeds(spark, base).master)


def latest_record_state(spark: SparkSession, base: str) -> DataFrame:
    return profile.latest_record_state(Feeds(spark, base).master)


def clamp_comment_times(spark: SparkSession, base: str) -> DataFrame:
    return profile.clamp_times(Feeds(spark, base).comments)


# Entities and golden records ----------------------------------------------------------------

class _Entities:
    """The securities behind the deliveries; with ``before``, only what had arrived by then counts."""

    def __init__(self, spark: SparkSession, base: str, min_shared: int = 2, before: str | None = None):
        self.f = Feeds(spark, base)
        self.master, self.comments = self.f.master, self.f.comments
        if before is not None:
            cutoff = F.lit(before).cast("timestamp")
            self.master, self.comments = self.master.where(F.col("ingest_time") < cutoff), self.comments.where(F.col("comment_time") < cutoff)
        self.resolved = entities.resolve_entities(self.master, min_shared)

    @cached_property
    def attached(self) -> DataFrame:
        """Deliveries with their entity, written once for the several aggregates that read them."""
        checkpoint_root(self.f.spark)
        deliveries = self.master.select(*entities.ATTACHED_COLUMNS)
        return entities.attach_entities(deliveries, self.resolved).checkpoint()

    @cached_property
    def merged(self) -> DataFrame:
        """As ``attached``, with deliveries that differ in their time at most merged first."""
        checkpoint_root(self.f.spark)
        return entities.attach_entities(entities.merge_deliveries(self.master), self.resolved).checkpoint()

    @property
    def golden(self) -> DataFrame:
        return entities.golden_records(self.merged, self.f.rules)

    @cached_property
    def stored_golden(self) -> DataFrame:
        """For jobs that read the golden records more than once."""
        return self.golden.checkpoint()

    @property
    def overridden(self) -> DataFrame:
        return entities.apply_overrides(self.stored_golden, self.merged, self.comments)

    @property
    def edition(self) -> DataFrame:
        """The golden records as published, overrides applied."""
        return publication.golden_edition(self.stored_golden, self.overridden)

    @cached_property
    def crosswalk(self) -> DataFrame:
        """The security of each vendor record."""
        return entities.entity_crosswalk(self.f.master, self.resolved).select(entities.HASH, "entity_id").checkpoint()

    @cached_property
    def positions(self) -> DataFrame:
        """Positions with the entity behind each."""
        return positions.link_positions(self.f.positions, self.crosswalk, self.stored_golden)


def resolve_entities(spark: SparkSession, base: str) -> DataFrame:
    return _Entities(spark, base).resolved


def golden_records(spark: SparkSession, base: str) -> DataFrame:
    e = _Entities(spark, base)
    return _publish(e.f, e.golden, "golden_records")


def apply_steward_overrides(spark: SparkSession, base: str) -> DataFrame:
    e = _Entities(spark, base)
    return entities.apply_overrides(e.golden, e.merged, e.f.comments)


def attribute_lineage(spark: SparkSession, base: str) -> DataFrame:
    e = _Entities(spark, base)
    return entities.attribute_lineage(e.golden.checkpoint(), e.merged, e.f.comments)


def entity_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    e = _Entities(spark, base)
    return _publish(e.f, entities.entity_crosswalk(e.f.master, e.resolved), "entity_crosswalk")


def vendor_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Scores the vendors as delivered, before the master folds some of them together."""
    e = _Entities(spark, base)
    delivered = e.f.raw_master.withColumn("feed_vendor", changelog_vendor("vendor", e.f.rules))
    rows = silver.master_rows(delivered, e.f.rules).select(*entities.ATTACHED_COLUMNS, "week_start", "feed_vendor")
    checkpoint_root(spark)
    attached = entities.attach_entities(rows, e.resolved).checkpoint()
    return entities.vendor_accuracy(entities.golden_records(attached, e.f.rules), attached, "feed_vendor")


def entity_summary(spark: SparkSession, base: str) -> DataFrame:
    e = _Entities(spark, base)
    return entities.entity_summary(e.f.master, e.attached, e.f.rules)


def fix_effect(spark: SparkSession, base: str) -> DataFrame:
    e = _Entities(spark, base)
    lin = lineage.lineage_completeness(e.f.master, e.f.comments, e.f.rules)
    return entities.fix_effect(e.f.daily, lin, entities.attach_entities(entities.first_dates(e.master), e.resolved), e.f.rules)


def duplicate_ratio_by_period(spark: SparkSession, base: str) -> DataFrame:
    e = _Entities(spark, base)
    r = e.f.rules
    periods = [
        ("pre", r.calendar_start, r.incident_start - timedelta(days=1)),
        ("event", r.incident_start, r.incident_end),
        ("post", r.incident_end + timedelta(days=1), r.calendar_end),
    ]
    return entities.duplicate_ratio_by_period(e.f.master, e.resolved, periods)


def golden_record_history(spark: SparkSession, base: str) -> DataFrame:
    e = _Entities(spark, base)
    return _publish(e.f, history.golden_record_history(e.attached, e.f.comments, e.f.rules), "golden_record_history")


def carry_entity_ids(spark: SparkSession, base: str, cutoff: str = pipeline.LOAD_CUTOFF) -> DataFrame:
    e = _Entities(spark, base)
    return history.carry_entity_ids(history.entities_before(e.f.master, cutoff), e.resolved)


def suggest_entity_merges(spark: SparkSession, base: str) -> DataFrame:
    e = _Entities(spark, base)
    return history.suggest_entity_merges(e.resolved, e.stored_golden)


def repair_identifiers(spark: SparkSession, base: str) -> DataFrame:
    """Writes the deliveries with repaired identifiers as a table of their own; the silver master stays as it is."""
    e = _Entities(spark, base)
    return _publish(e.f, publication.repair_identifiers(e.master, e.resolved, e.golden), "repaired_security_master")


def ticker_migration_map(spark: SparkSession, base: str, change_time: str = "2025-08-19T00:00:00Z") -> DataFrame:
    """Reads the deliveries that the feed itself calls Bloomberg's, before the master folds other vendors into it."""
    e = _Entities(spark, base)
    delivered = e.f.raw_master.where(F.lower(F.trim("vendor")) == "bloomberg")
    return publication.ticker_migration_map(entities.attach_entities(silver.master_rows(delivered, e.f.rules), e.resolved), change_time)


def publish_golden_master(spark: SparkSession, base: str, cutoff: str = pipeline.LOAD_CUTOFF) -> DataFrame:
    """Writes the golden master under ids that survive reloads; returns what changed since the edition before ``cutoff``."""
    now, then = _Entities(spark, base), _Entities(spark, base, before=cutoff)
    carried = history.carry_entity_ids(then.resolved, now.resolved).checkpoint()
    edition = now.edition.join(carried.select("entity_id", "master_id"), "entity_id").select("master_id", *publication.EDITION_COLUMNS)
    published = _publish(now.f, edition, "published_golden_master")
    return publication.edition_changes(then.edition.withColumnRenamed("entity_id", "master_id"), published, carried)


# Positions and steward work -----------------------------------------------------------------

def link_positions_to_entities(spark: SparkSession, base: str) -> DataFrame:
    return _Entities(spark, base).positions


def exposure_by_golden_sector(spark: SparkSession, base: str) -> DataFrame:
    e = _Entities(spark, base)
    return positions.exposure_by_golden_sector(e.positions, e.stored_golden, e.overridden)


def fund_lookthrough_exposure(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return positions.fund_lookthrough_exposure(f.positions, f.constituents)


def override_reporting_effect(spark: SparkSession, base: str) -> DataFrame:
    e = _Entities(spark, base)
    return stewards.override_reporting_effect(e.stored_golden, e.merged, e.f.comments, e.positions)


def steward_review_queue(spark: SparkSession, base: str) -> DataFrame:
    e = _Entities(spark, base)
    return stewards.steward_review_queue(profile.latest_record_state(e.f.master), e.crosswalk, e.f.comments, e.positions.checkpoint())


def steward_disputes(spark: SparkSession, base: str) -> DataFrame:
    e = _Entities(spark, base)
    return stewards.steward_disputes(e.comments, e.crosswalk)


def steward_throughput(spark: SparkSession, base: str) -> DataFrame:
    f = Feeds(spark, base)
    return stewards.steward_throughput(f.comments, f.master)


# Keys, numbering and sampling ---------------------------------------------------------------

def record_fingerprint(spark: SparkSession, base: str) -> DataFrame:
    m = Feeds(spark, base).master
    return m.select("ingest_id", sampling.record_fingerprint(m).alias("record_key"))


def sequence_ids(spark: SparkSession, base: str) -> DataFrame:
    return sampling.sequence_ids(Feeds(spark, base).master)


def shuffle_rows(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    c = Feeds(spark, base).comments
    return sampling.shuffle_rows(c.select("comment_id"), "comment_id", seed).select("position", "comment_id")


def normalize_basket_weights(spark: SparkSession, base: str) -> DataFrame:
    c = Feeds(spark, base).constituents
    out = sampling.normalize_weights(c, ["etf_isin", "date"], "weight", tie=["constituent_isin", "constituent_id"])
    return out.select("constituent_id", "etf_isin", "constituent_isin", "date", "weight", "normalized_weight")


def weighted_sample_rows(spark: SparkSession, base: str, n: int = 1000, seed: int = 42) -> DataFrame:
    f = Feeds(spark, base)
    m = silver.master_rows(sampling.with_copy_number(f.raw_master), f.rules)
    w = sampling.comment_sampler_weight(f.rules)
    out = sampling.weighted_sample(m, w, n, seed, ["_content", "_copy"])
    return out.select("ingest_id", "source_record_hash", "region", "ingest_time", "weight")


def weighted_resample_rows(spark: SparkSession, base: str, n: int = 100000, seed: int = 42) -> DataFrame:
    f = Feeds(spark, base)
    m = silver.master_rows(sampling.with_copy_number(f.raw_master), f.rules)
    m = m.select("_content", "_copy", "ingest_id", "region", "is_adr", "is_etf")
    out = sampling.weighted_resample(m, sampling.incident_boost_weight(), n, seed, ["_content", "_copy"])
    return out.select("draw", "ingest_id", "region", "weight")


def resize_table(spark: SparkSession, base: str, n: int = 50000, seed: int = 42) -> DataFrame:
    f = Feeds(spark, base)
    rows = silver.silver_holdings(sampling.with_copy_number(f.raw("raw_holdings_report")), keep=("_content", "_copy"))
    out = sampling.resize(rows, n, seed, ["_content", "_copy"])
    return out.select("portfolio_id", "date", "region", "sector_code", "exposure_usd", "golden_resolved", "sub_product")


# Landing, registration, validation and the pipeline -----------------------------------------

def _raw_tables(f: Feeds) -> dict[str, DataFrame]:
    return {name: f.raw(name) for name in RAW_TABLES}


def land_raw_files(spark: SparkSession, base: str, target: str | None = None, num_files: int = 5) -> DataFrame:
    """Lands the five raw tables under ``target`` (a fresh folder in the shared checkpoint
    area when not given) and reports what was written."""
    f = Feeds(spark, base)
    out = target or scratch_path(spark, "landing")
    return raw_sources.land_raw_files(spark, _raw_tables(f), out, num_files)


def register_raw_tables(spark: SparkSession, base: str) -> DataFrame:
    Feeds(spark, base)
    return catalog.register_raw_tables(spark, base)


def validate_raw_tables(spark: SparkSession, base: str) -> DataFrame:
    return validate.validate_raw_tables(_raw_tables(Feeds(spark, base)))


def refresh_all_tables(spark: SparkSession, base: str) -> DataFrame:
    return pipeline.refresh_all_tables(spark, base)


def upsert_silver_master(spark: SparkSession, base: str) -> DataFrame:
    return pipeline.upsert_silver_master(spark, base)


def report_from_gold(spark: SparkSession, base: str) -> DataFrame:
    """Refreshes the gold tables and reads all incident reports from them; ``pipeline.stored_reports`` reads them again."""
    pipeline.refresh_all_tables(spark, base)
    return pipeline.stored_reports(spark)
