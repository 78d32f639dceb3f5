"""Column cleaners on small hand-built rows, odd values included."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from secmdm.functions import cleanse as C
from secmdm.functions.calendar import parse_time


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_identifiers_keep_only_alphanumerics(spark):
    got = _one(spark, [" c-ab.12 ", "US-0378 33", "", None, "äb1"], C.clean_identifier)
    assert got == ["CAB12", "US037833", "", None, "B1"]


def test_identifier_cleaning_is_idempotent(spark):
    vals = [" c-ab.12 ", "US-0378 33", "", None]
    once = _one(spark, vals, C.clean_identifier)
    assert _one(spark, once, C.clean_identifier) == once


def test_master_vendor_variants(spark):
    got = _one(spark, ["Moody's", "Moody’s", "moodys ", " FACTSET ", "BLOOMBERG", None, "Quillon Data"],
               C.master_vendor)
    assert got == ["bloomberg", "bloomberg", "bloomberg", "factset", "bloomberg", "unknown", "Quillon Data"]
    kept = _one(spark, ["Moodys"], lambda c: C.master_vendor(c, keep_moodys=True))
    assert kept == ["moody's"]


def test_changelog_vendor_and_enums(spark):
    assert _one(spark, ["MOODYS", "Internal-MDM", "bloomberg ", None, "Other"], C.changelog_vendor) == [
        "moody's", "internal-mdm", "bloomberg", "unknown", "Other"]
    assert _one(spark, ["global", " EMEA", "latam", None], C.scope_region) == ["Global", "Emea", "Global", "Global"]
    assert _one(spark, ["ADR mapping", "identifiers", "Reference data"], C.change_module) == [
        "Adr Mapping", "Identifiers", "Reference data"]


def test_share_class_and_region(spark):
    got = _one(spark, ["Common Stock", "Pref", "class a ", "CLASS B", "ADR", None, "Class C"], C.share_class)
    assert got == ["common", "preferred", "class a", "class b", "adr", "common", "Class C"]
    assert _one(spark, [" emea", "Apac ", "LATAM", None, "U.S."], C.region) == ["EMEA", "APAC", "US", "US", "US"]


def test_holdings_sub_product_does_not_trim(spark):
    assert _one(spark, ["ETF", " ETF", "Share Class", "Shareclass", None], C.holdings_sub_product) == [
        "etf", "shareclass", "shareclass", "shareclass", "shareclass"]


def test_error_codes_need_three_letters(spark):
    # Made-up change-log notes.
    got = _one(spark, ["refs MDM-ID-3102 and MDM-LIN-2207, MDM-COM-1905", "no codes", None], C.error_codes)
    assert got == ["MDM-LIN-2207,MDM-COM-1905", "", None]


def test_times_parse_to_utc_and_nat_is_null(spark):
    df = spark.createDataFrame([("2025-08-20T23:30:00.000Z",), ("NaT",), ("garbage",), (None,)], "t string")
    out = df.select(parse_time(df, "t").alias("ts")).collect()
    assert out[0].ts == datetime(2025, 8, 20, 23, 30) and all(r.ts is None for r in out[1:])


def _raw_master(spark, rows):
    schema = ("ingest_id string, ingest_time string, vendor string, symbol string, cusip string, isin string, "
              "sedol string, bloomberg_ticker string, issuer_name string, share_class string, is_adr boolean, "
              "is_etf boolean, sector_code string, region string, source_record_hash string")
    return spark.createDataFrame(rows, schema)
