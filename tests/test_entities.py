"""Entity resolution against a brute-force union-find, and golden-record tie rules."""

from __future__ import annotations

from datetime import date, datetime
from itertools import combinations

from pyspark.sql import functions as F

from table_checks import data_dir
from secmdm.operators import entities
from secmdm.operators.sampling import global_positions
from secmdm.plans.feeds import Feeds

MASTER_COLS = ("ingest_id", "ingest_time", "vendor", "cusip", "isin", "sedol", "issuer_name", "share_class",
               "sector_code", "region", "is_adr", "is_etf", "source_record_hash")


def brute_force(tuples, k=2):
    """Union-find over all pairs: fine for a few thousand tuples in a test."""
    parent = {t: t for t in tuples}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in combinations(tuples, 2):
        if sum(1 for i in range(3) if a[i] is not None and a[i] == b[i]) >= k:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[ra] = rb
    key = {t: "|".join(v or "" for v in t) for t in tuples}
    groups = {}
    for t in tuples:
        groups.setdefault(find(t), []).append(key[t])
    return {t: min(groups[find(t)]) for t in tuples}


def test_resolution_matches_brute_force_on_real_tuples(spark):
    master = Feeds(spark, data_dir("sf0.001")).master
    got = {(r.cusip, r.isin, r.sedol): r.entity_id for r in entities.resolve_entities(master).collect()}
    want = brute_force(list(got))
    assert got == want


def test_chains_link_transitively_and_blanks_are_ignored(spark):
    # Made-up identifiers: a chain a-b-c where each neighbour shares exactly two fields.
    rows = [
        ("1", "C1", "I1", "S1"), ("2", "C1", "I1", "S2"), ("3", "C9", "I1", "S2"),
        ("4", "", "", ""), ("5", None, "I7", None), ("6", "C5", "I5", "S5"), ("7", "C5", "I6", "S6"),
    ]
    df = spark.createDataFrame(rows, "ingest_id string, cusip string, isin string, sedol string")
    out = {(r.cusip, r.isin, r.sedol): r.entity_id for r in entities.resolve_entities(df).collect()}
    assert out[("C1", "I1", "S1")] == out[("C1", "I1", "S2")] == out[("C9", "I1", "S2")] == "C1|I1|S1"
    assert (None, None, None) not in out
    assert out[(None, "I7", None)] == "|I7|"
    assert out[("C5", "I5", "S5")] != out[("C5", "I6", "S6")]
    assert entities.resolve_entities(df.repartition(5)).collect() is not None


def _master(spark, rows):
    schema = ("ingest_id string, ingest_time timestamp, vendor string, cusip string, isin string, sedol string, "
              "issuer_name string, share_class string, sector_code string, region string, is_adr boolean, "
              "is_etf boolean, source_record_hash string")
    return spark.createDataFrame(rows, schema)


def test_golden_record_ties_follow_vendor_then_recency(spark):
    t1, t2 = datetime(2025, 8, 1), datetime(2025, 9, 1)
    # Made-up deliveries of one security by two vendors.
    rows = [
        ("1", t1, "factset", "C1", "I1", "S1", "Acme", "common", "GSX-1", "US", True, False, "H1"),
        ("2", t2, "bloomberg", "C1", "I1", "S1", "Acme Inc", "common", "GSX-2", "US", False, False, "H2"),
        ("3", t2, "factset", "C1", "I1", "S1", "Acme", "adr", "GSX-2", "US", None, False, "H1"),
        ("4", t1, "bloomberg", "C1", "I1", "S1", "Acme Inc", "adr", "GSX-1", "US", True, False, None),
    ]
    m = _master(spark, rows)
    resolved = entities.resolve_entities(m)
    attached = entities.attach_entities(m, resolved)
    g = entities.golden_records(attached).collect()
    assert len(g) == 1
    r = g[0]
    # Two rows each: bloomberg ranks first for issuer and class.
    assert r.issuer_name == "Acme Inc" and r.share_class == "adr"
    # Sector: both values have two rows and a bloomberg row; GSX-2 is the more recent.
    assert r.sector_code == "GSX-2"
    assert r.is_adr is True and r.is_etf is False
    assert (r.source_rows, r.vendors, r.records) == (4, 2, 2)


def test_merged_deliveries_give_the_same_golden_records(spark):
    t1, t2 = datetime(2025, 8, 1), datetime(2025, 9, 1)
    # Made-up deliveries: the older name comes more often, a flag is tied, a time is missing.
    old = ("factset", "C1", "I1", "S1", "Acme", "common", "GSX-1", "US", True, None, "H1")
    new = ("bloomberg", "C1", "I1", "", "Acme Inc", "common", "GSX-2", "US", False, None, None)
    m = _master(spark, [("1", t1, *old), ("2", t2, *old), ("3", None, *old), ("4", t2, *new), ("5", t1, *new), ("6", t1, *new[:-1], "H2")])
    resolved, merged = entities.resolve_entities(m), entities.merge_deliveries(m)
    assert merged.count() == 3
    got = entities.golden_records(entities.attach_entities(merged, resolved)).collect()
    assert got == entities.golden_records(entities.attach_entities(m, resolved)).collect()
    assert (got[0].source_rows, got[0].vendors, got[0].records, got[0].is_adr, got[0].is_etf) == (6, 2, 2, True, None)


def test_overrides_take_latest_approved_comment(spark):
    t = datetime(2025, 8, 1)
    # Made-up delivery and steward comments.
    m = _master(spark, [("1", t, "factset", "C1", "I1", "S1", "Acme", "common", "GSX-1", "US", False, False, "H1")])
    attached = entities.attach_entities(m, entities.resolve_entities(m))
    golden = entities.golden_records(attached)
    comments = spark.createDataFrame([
        ("K1", "H1", "sector_code", "GSX-7", datetime(2025, 8, 2), True),
        ("K2", "H1", "sector_code", "GSX-8", datetime(2025, 8, 3), True),
        ("K3", "H1", "sector_code", "GSX-9", datetime(2025, 8, 4), False),
        ("K4", "H1", "is_adr", "maybe", datetime(2025, 8, 5), True),
        ("K5", "H1", "is_adr", "TRUE", datetime(2025, 8, 1), True),
    ], "comment_id string, source_record_hash string, attribute_name string, new_value string, "
       "comment_time timestamp, is_approved boolean")
    r = entities.apply_overrides(golden, attached, comments).collect()[0]
    assert r.sector_code == "GSX-8" and r.is_adr is True and r.issuer_name == "Acme"
    assert r.overridden == ["is_adr", "sector_code"]


def test_new_entities_are_dated_by_one_row_of_each_tuple(spark):
    # Made-up identifiers: two tuples of one security, and many deliveries of the first.
    days = [date(2025, 9, n) for n in range(1, 21)]
    rows = [("C1", "I1", "S1", d) for d in days] + [("C1", "I1", "S2", date(2025, 8, 3)), (None, "", None, days[0]), ("C2", "I2", "S3", None)]
    master = spark.createDataFrame(rows, "cusip string, isin string, sedol string, date date")
    first = entities.first_dates(master)
    assert first.count() == 4
    seen = entities.first_seen(entities.attach_entities(first, entities.resolve_entities(master)))
    assert {tuple(r) for r in seen.collect()} == {("C1|I1|S1", date(2025, 8, 3)), ("C2|I2|S3", None)}


def test_numbering_few_rows_takes_few_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        numbered = global_positions(spark.range(500).withColumn("key", -F.col("id")), [F.col("key")]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert all(r.position == 499 - r.id for r in numbered)
    assert len({r.task for r in numbered}) <= spark.sparkContext.defaultParallelism
