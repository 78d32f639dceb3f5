"""Named tables that are replaced, and hand-worked rows for cleaning, filters, conflicts and exposure."""

from __future__ import annotations

from datetime import date, datetime

from secmdm.functions.calendar import parse_time
from secmdm.functions.cleanse import clean_identifier
from secmdm.operators import exposure
from secmdm.plans import jobs, pipeline
from secmdm.schemas import GOLD_TABLES, SILVER_TABLES
from secmdm.sources.catalog import replace_table
from secmdm.sources.raw import land_raw_files
from table_checks import data_dir


def test_a_replaced_table_leaves_earlier_readers_whole(spark):
    first = spark.table(replace_table(spark.range(5).toDF("n"), "replaced", "numbers"))
    replace_table(spark.range(3).toDF("n"), "replaced", "numbers")
    assert first.count() == 5
    assert spark.table("replaced.numbers").count() == 3


def test_refresh_counts_can_be_read_after_another_build(spark):
    sizes = pipeline.refresh_all_tables(spark, data_dir("sf0.001"))
    jobs.build_silver_security_master(spark, data_dir("odd"))
    assert sorted(r["table_name"] for r in sizes.collect()) == sorted((*SILVER_TABLES, *GOLD_TABLES))


def test_reports_from_stored_tables_are_the_reports_themselves(spark):
    base = data_dir("sf0.001")
    rows = jobs.report_from_gold(spark, base).collect()
    assert [r["report"] for r in rows] == sorted(r["report"] for r in rows)
    for name in sorted({r["report"] for r in rows} | {"report_daily_conflicts", "report_weekly_mix", "report_lineage_trend", "report_daily_exposure"}):
        alone = getattr(jobs, name)(spark, base)
        own = [tuple(r[c] for c in alone.columns) for r in rows if r["report"] == name]
        for a, b in zip(own, [tuple(r) for r in alone.collect()], strict=True):
            assert a[:-1] == b[:-1] and (a[-1] == b[-1] or abs(a[-1] - b[-1]) < 1e-6 * abs(b[-1]))  # sums of doubles differ in their last bits
    assert pipeline.stored_reports(spark).count() == len(rows)


def test_upsert_holds_only_the_latest_input(spark):
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    pipeline.upsert_silver_master(spark, data_dir("odd")).count()
    base = data_dir("sf0.001")
    wanted = spark.read.parquet(f"{base}/raw_security_master_ingest.parquet").select("ingest_id").distinct().count()
    assert pipeline.upsert_silver_master(spark, base).count() == wanted
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode


def test_identifiers_lose_a_trailing_newline_and_times_need_a_date(spark):
    rows = spark.createDataFrame([("ABC\n", "12:30"), ("a-b c", "2025-08-20T09:30:00.000Z"), (None, "NaT")], "id string, t string")
    got = rows.select(clean_identifier("id"), parse_time(rows, "t")).collect()
    assert [tuple(r) for r in got] == [("ABC", None), ("ABC", datetime(2025, 8, 20, 9, 30)), (None, None)]


def test_small_tables_land_in_the_files_asked_for(spark, tmp_path):
    frames = {"six": spark.range(6).repartition(6), "two": spark.range(2), "none": spark.range(0)}
    got = land_raw_files(spark, frames, str(tmp_path), num_files=5).collect()
    assert [tuple(r) for r in got] == [("raw_six", 6, 5), ("raw_two", 2, 1), ("raw_none", 0, 1)]


def test_exposure_impact_by_hand(spark):
    """Unresolved rows count inside the window where the sector's mean moved from before to after the cutoff."""
    rows = [(date(2025, 8, 21), "US", "etf", "A", 10.0, False), (date(2025, 8, 26), "US", "etf", "A", 30.0, False),
            (date(2025, 8, 26), "US", "etf", "A", 99.0, True), (date(2025, 10, 1), "US", "etf", "A", 30.0, False),
            (date(2025, 8, 22), "US", "adr", "B", 5.0, False), (date(2025, 8, 27), "US", "adr", "B", 5.0, False)]
    holdings = spark.createDataFrame(rows, "date date, region string, sub_product string, sector_code string, exposure_usd double, golden_resolved boolean")
    got = {(r[0], r[2]): r[3] for r in exposure.exposure_impact(holdings).collect()}
    assert got[date(2025, 8, 21), "etf"] == 10.0 and got[date(2025, 8, 26), "etf"] == 30.0
    assert got[date(2025, 10, 1), "etf"] == 0.0 and got[date(2025, 8, 22), "adr"] == 0.0


def test_missing_exposures_add_nothing(spark):
    """Groups in which every row counts and has no exposure are NULL, others are not."""
    rows = [(date(2025, 8, 21), "US", "etf", "A", None, False), (date(2025, 8, 22), "US", "etf", "A", 10.0, False),
            (date(2025, 8, 22), "US", "etf", "A", None, False), (date(2025, 8, 23), "US", "etf", None, None, False)]
    holdings = spark.createDataFrame(rows, "date date, region string, sub_product string, sector_code string, exposure_usd double, golden_resolved boolean")
    got = {r["date"].day: r["misclassified_exposure_usd"] for r in exposure.exposure_impact(holdings).collect()}
    assert got == {21: None, 22: 10.0, 23: 0.0}
