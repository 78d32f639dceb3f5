"""Landing, registration, validation, the full refresh and the incremental upsert."""

from __future__ import annotations

import glob
import uuid

from pyspark.sql import functions as F

from table_checks import data_dir
from secmdm.plans import jobs, pipeline
from secmdm.plans.feeds import Feeds
from secmdm.schemas import RAW_TABLES
from secmdm.session import scratch_path
from secmdm.sources import catalog, raw, validate


def test_land_round_trip_keeps_the_bag_of_rows(spark):
    base = data_dir("odd")
    target = scratch_path(spark, "land-test")
    report = {r.folder: r for r in jobs.land_raw_files(spark, base, target, num_files=3).collect()}
    assert set(report) == set(RAW_TABLES)
    for name in RAW_TABLES:
        original = raw.read_raw_table(spark, base, name)
        landed = raw.read_raw_table(spark, target, name)
        assert report[name].rows_written == original.count()
        assert report[name].files_written == 3
        assert original.exceptAll(landed).count() == 0 and landed.exceptAll(original).count() == 0


def test_timestamps_become_iso_text_with_nat(spark):
    df = spark.createDataFrame([("a", "2025-08-20 09:30:00.123456"), ("b", None)], "k string, t string").select(
        "k", F.col("t").cast("timestamp").alias("t"))
    out = {r.k: r.t for r in raw.timestamps_to_iso(df).collect()}
    assert out == {"a": "2025-08-20T09:30:00.123Z", "b": "NaT"}


def test_small_tables_land_as_one_file(spark):
    target = scratch_path(spark, "land-small")
    df = spark.createDataFrame([("x",)], "ingest_id string")
    out = raw.land_raw_files(spark, {"security_master_ingest": df}, target, num_files=5).collect()
    assert out[0].folder == "raw_security_master_ingest" and out[0].files_written == 1


def test_part_files_take_over_whole_pieces_of_the_input(spark):
    target = scratch_path(spark, "land-pieces")
    df = spark.range(0, 600, 1, 6).select(F.col("id").cast("string").alias("ingest_id"), F.spark_partition_id().alias("piece"))
    out = raw.land_raw_files(spark, {"security_master_ingest": df}, target, num_files=3).collect()
    assert (out[0].rows_written, out[0].files_written) == (600, 3)
    landed = spark.read.parquet(f"{target}/raw_security_master_ingest")
    assert landed.select("piece", F.input_file_name()).distinct().count() == 6


def test_register_creates_described_tables(spark):
    db = f"reg_{uuid.uuid4().hex[:8]}"
    counts = {r.table_name: r.row_count for r in catalog.register_raw_tables(spark, data_dir("sf0.001"), db).collect()}
    for name in RAW_TABLES:
        assert counts[name] == raw.read_raw_table(spark, data_dir("sf0.001"), name).count()
        assert catalog.table_description(spark, catalog.qualified(db, name))


def test_validate_counts_and_quarantine(spark):
    db = f"val_{uuid.uuid4().hex[:8]}"
    f = Feeds(spark, data_dir("odd"))
    tables = {n: f.raw(n) for n in RAW_TABLES}
    out = {(r.table_name, r.check_name): r for r in validate.validate_raw_tables(tables, db).collect()}
    assert len(out) == 15
    m = tables["raw_security_master_ingest"]
    assert out[("raw_security_master_ingest", "repeated_row")].failing_rows == m.count() - m.distinct().count()
    bad = out[("raw_security_master_ingest", "bad_time")].failing_rows
    assert bad == spark.table(catalog.qualified(db, "quarantine_raw_security_master_ingest")).count() > 0


def test_refresh_all_tables_is_idempotent(spark):
    db = f"ref_{uuid.uuid4().hex[:8]}"
    first = {r.table_name: r.row_count for r in pipeline.refresh_all_tables(spark, data_dir("sf0.001"), db).collect()}
    assert len(first) == 15 and first["gold_date_spine"] == 190
    assert first["gold_lineage_completeness_timeseries"] == 190 * 9
    again = {r.table_name: r.row_count for r in pipeline.refresh_all_tables(spark, data_dir("sf0.001"), db).collect()}
    assert first == again
    assert catalog.table_description(spark, catalog.qualified(db, "gold_exposure_impact"))


def test_millisecond_encoding_floors_and_drops_the_zone(spark):
    df = spark.createDataFrame([("2025-08-20 09:30:00.123456",), (None,)], "t string").select(
        F.col("t").cast("timestamp").alias("t"))
    out = raw.timestamps_to_millis(df)
    assert out.schema["t"].dataType.typeName() == "timestamp_ntz"
    values = [r.t for r in out.collect()]
    assert str(values[0]) == "2025-08-20 09:30:00.123000" and values[1] is None
