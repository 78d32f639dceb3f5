"""Plan properties: JVM-side execution, pruned scans, pushed filters, partition independence."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from table_checks import data_dir
from secmdm.functions.calendar import rows_of_dates
from secmdm.operators import  lineage, quality
from secmdm.plans.feeds import Feeds
from secmdm.sources.raw import read_raw_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_quality_copies_no_rows_to_count_distinct_values(spark):
    columns = "date date, region string, sub_product string, isin string, cusip string, bloomberg_ticker string, vendor string, identifier_conflict_flag boolean, adr_mapping_issue_flag boolean"
    day = (date(2025, 8, 1), "EMEA", "adr")
    rows = [
        (*day, "I1", "C1", "AB LN", "factset", True, False), (*day, "I1", "C2", "AB.LN", "bloomberg", True, False), (*day, "I1", "", "", None, False, True),
        (*day, "I2", None, "CD", "factset", False, False), (*day, "I2", None, "", "bloomberg", False, False),
        (*day, "I3", "C3", "EF", "factset", False, False), (*day, "I3", "C3", "GH", None, False, False),
    ]
    daily = quality.quality_daily(spark.createDataFrame(rows, columns))
    assert "Expand" not in _plan(daily)
    assert [tuple(r) for r in daily.collect()] == [(*day, 2, 3, 1)]


def test_daily_quality_shuffles_identifiers_once(spark):
    daily = quality.quality_daily(spark.createDataFrame([], "date date, region string, sub_product string, isin string, cusip string, bloomberg_ticker string, vendor string, identifier_conflict_flag boolean, adr_mapping_issue_flag boolean"))
    assert _plan(daily).count("Exchange hashpartitioning") <= 2  # by identifier, then by daily key


def test_discordant_groups_copy_no_rows(spark):
    day = date(2025, 8, 1)
    rows = [  # made-up identifiers
        (day, "A", "common", "C1", "I1", ""), (day, "A", "common", "C1", "I2", None), (day, "B", "common", "C2", "I3", ""), (day, "B", "common", "C2", "", "S1"),
        (None, None, "adr", None, None, "S1"), (None, None, "adr", None, None, "S2"), (None, None, "adr", None, None, "S2"), (day, None, "adr", None, None, "S3"),
    ]
    found = quality.discordant_groups(spark.createDataFrame(rows, "date date, issuer_name string, share_class string, cusip string, isin string, sedol string"))
    assert "Generate" not in _plan(found)
    assert sorted(map(tuple, found.collect()), key=repr) == [(None, None, "adr"), (day, "A", "common")]


def test_lineage_stores_cells_and_not_records(spark):
    day = date(2025, 8, 1)
    rows = [  # made-up records: R1 has two vendors on different days, R2 a comment, R3 and the missing key neither
        (day, "US", "etf", "R1", "factset"), (date(2025, 8, 2), "US", "etf", "R1", "bloomberg"), (day, "US", "etf", "R2", "factset"),
        (day, "US", "etf", "R3", "factset"), (day, "US", "etf", None, "factset"), (day, "US", "etf", None, "bloomberg"),
    ]
    master = spark.createDataFrame(rows, "date date, region string, sub_product string, source_record_hash string, vendor string")
    comments = spark.createDataFrame([("R2", True), ("R2", True), ("R3", False), (None, True)], "source_record_hash string, is_approved boolean")
    found = lineage.lineage_completeness(master, comments)
    assert "_rec" not in _plan(found) and "vendor" not in _plan(found)
    got = {r.date.day: float(r.lineage_completeness_pct) for r in found.where("month(date) = 8 and lineage_completeness_pct > 0").collect()}
    assert got == {1: 40.0, 2: 100.0}


def test_stored_rows_meet_the_touched_dates_without_a_shuffle(spark):
    rows = [(date(2025, 8, 1), 1), (date(2025, 8, 2), 2), (None, 3)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the arriving rows were many
    try:
        found = rows_of_dates(spark.createDataFrame(rows, "date date, n int"), spark.createDataFrame([rows[0], rows[0], rows[2]], "date date, x int"))
        assert "BroadcastHashJoin" in _plan(found) and "SortMergeJoin" not in _plan(found)
        assert sorted(r.n for r in found.collect()) == [1, 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_scans_read_only_the_needed_columns_and_push_filters(spark):
    raw = read_raw_table(spark, data_dir("sf0.001"), "raw_security_master_ingest")
    df = raw.where(F.col("vendor") == "FactSet").select("ingest_id", "vendor")
    plan = _plan(df)
    assert "ReadSchema: struct<ingest_id:string,vendor:string>" in plan
    assert "EqualTo(vendor,FactSet)" in plan
    daily = Feeds(spark, data_dir("sf0.001")).daily
    assert "source_record_hash" not in _plan(daily).split("ReadSchema")[1].split("\n")[0]
