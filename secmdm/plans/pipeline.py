"""The full refresh and the incremental silver master.

``refresh_all_tables`` rebuilds the five silver and ten gold tables in dependency order.
Each silver table is written first and gold tables read the written copy, so the master is
standardised once and every downstream table starts from stored Parquet.

``upsert_silver_master`` keeps the silver master in a table partitioned by date.  A merge
replaces rows by ``ingest_id`` and rewrites only the date partitions it touches, because
the day-level repeat count depends on every row of a date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secmdm.functions.calendar import date_spine, rows_of_dates
from secmdm.operators import exposure, kpis, lineage, quality, silver
from secmdm.operators.reports import all_reports, gold_vendor_changes
from secmdm.rules import DEFAULT_RULES, Rules
from secmdm.schemas import GOLD_TABLES, SILVER_TABLES
from secmdm.session import checkpoint_root, partition_overwrite, prepare, scratch_path
from secmdm.sources.catalog import DEFAULT_DATABASE, qualified, replace_table
from secmdm.sources.raw import read_raw_table


def refresh_all_tables(spark: SparkSession, base: str, database: str = DEFAULT_DATABASE,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rebuilds every silver and gold table from the raw tables under ``base``; reports row counts."""
    prepare(spark)

    def raw(name: str) -> DataFrame:
        return read_raw_table(spark, base, name)

    def write(df: DataFrame, name: str) -> DataFrame:
        return spark.table(replace_table(df, database, name))

    master = write(silver.silver_security_master(raw("raw_security_master_ingest"), rules), "silver_security_master_ingest")
    write(silver.silver_etf_constituents(raw("raw_etf_constituents")), "silver_etf_constituents")
    changes = write(silver.silver_vendor_change_log(raw("raw_vendor_change_log"), rules), "silver_vendor_change_log")
    comments = write(silver.silver_steward_commentary(raw("raw_steward_commentary")), "silver_steward_commentary")
    holdings = write(silver.silver_holdings(raw("raw_holdings_report")), "silver_holdings_report")

    write(date_spine(spark, rules), "gold_date_spine")
    daily = write(quality.quality_daily(master), "gold_master_quality_timeseries")
    write(quality.quality_weekly(daily), "gold_master_quality_weekly")
    write(lineage.lineage_completeness(master, comments, rules), "gold_lineage_completeness_timeseries")
    write(gold_vendor_changes(changes), "gold_vendor_change_log")
    impact = write(exposure.exposure_impact(holdings, rules), "gold_exposure_impact")
    write(exposure.exposure_cumulative(impact), "gold_exposure_impact_cumulative")
    write(kpis.master_summary(master, rules), "gold_security_master_summary")
    write(kpis.open_conflicts_latest(master), "gold_open_identifier_conflicts_latest")
    write(kpis.filter_values(master, holdings), "gold_global_filters_bridge")

    sizes = [(t, spark.table(qualified(database, t)).count()) for t in (*SILVER_TABLES, *GOLD_TABLES)]
    return spark.createDataFrame(sizes, "table_name string, row_count long")


def stored_reports(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The incident reports, read from the gold tables as the last refresh stored them; raw tables are not needed."""
    prepare(spark)

    def gold(name: str) -> DataFrame:
        return spark.table(qualified(database, f"gold_{name}"))

    return all_reports(gold("master_quality_timeseries"), gold("master_quality_weekly"), gold("lineage_completeness_timeseries"),
                       gold("vendor_change_log"), gold("exposure_impact"), gold("exposure_impact_cumulative"), gold("date_spine"))


#: Deliveries merged by ``ingest_id``, so without the repeats that the full refresh keeps.
MASTER_TABLE = "silver_security_master_merged"


def _table_order(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def load_master(rows: DataFrame, database: str = DEFAULT_DATABASE, name: str = MASTER_TABLE) -> str:
    """Writes a first batch of row-level master rows as a date-partitioned silver table."""
    first = silver.with_combo_counts(rows.dropDuplicates(["ingest_id"]))
    return replace_table(first, database, name, partition_by=["date"])


def merge_master(rows: DataFrame, database: str = DEFAULT_DATABASE, name: str = MASTER_TABLE) -> str:
    """Merges row-level master rows into the silver table by ``ingest_id``.

    Touched dates are the incoming rows' dates and the dates of stored rows they replace.
    Those partitions are rebuilt from the surviving stored rows plus the incoming ones,
    with the day-level counts recomputed, and written back with dynamic partition
    overwrite; a touched date left without rows is dropped.  Merging the same rows again
    gives the same table.
    """
    spark = rows.sparkSession
    table = qualified(database, name)
    incoming = rows.dropDuplicates(["ingest_id"]).select(*silver.MASTER_ROW_COLUMNS)
    stored = spark.table(table)
    ids = rows.select(F.col("ingest_id").alias("_id"))
    replaced_dates = stored.join(ids, stored.ingest_id == ids._id, "left_semi").select("date")
    checkpoint_root(spark)
    touched = rows.select("date").unionByName(replaced_dates).distinct().checkpoint()
    in_touched = rows_of_dates(stored, touched)
    survivors = in_touched.join(ids, in_touched.ingest_id == ids._id, "left_anti").select(*silver.MASTER_ROW_COLUMNS)
    # The table cannot be overwritten while it is read, so the rebuilt dates are stored apart first: as
    # Parquet, which takes a fraction of the space of checkpointed rows.
    apart = scratch_path(spark, "merge")
    silver.with_combo_counts(survivors.unionByName(incoming)).write.parquet(apart)
    rebuilt = spark.read.parquet(apart)
    empty_dates = touched.join(rebuilt, touched.date.eqNullSafe(rebuilt.date), "left_anti")
    # Touched dates are bounded by the calendar, so listing the emptied ones is small.
    emptied = [r["date"] for r in empty_dates.collect()]
    with partition_overwrite(spark):
        rebuilt.select(*_table_order(spark, table)).write.insertInto(table, overwrite=True)
    for d in emptied:
        value = "__HIVE_DEFAULT_PARTITION__" if d is None else d.isoformat()
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (date = '{value}')")
    spark.catalog.refreshTable(table)
    return table


#: Where the deliveries are parted into an earlier and a later load, if a job is not told.
LOAD_CUTOFF = "2025-09-01T00:00:00Z"


def upsert_silver_master(spark: SparkSession, base: str, cutoff: str = LOAD_CUTOFF,
                         database: str = DEFAULT_DATABASE, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Loads deliveries before ``cutoff`` as the first batch, then merges all later ones."""
    prepare(spark)
    rows = silver.master_rows(read_raw_table(spark, base, "raw_security_master_ingest"), rules)
    early = F.col("ingest_time") < F.lit(cutoff).cast("timestamp")
    table = load_master(rows.where(early), database)
    merge_master(rows.where(~F.coalesce(early, F.lit(False))), database)
    return spark.table(table).select(*silver.MASTER_COLUMNS)
