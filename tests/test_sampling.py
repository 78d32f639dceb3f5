"""Properties of keys, numbering and sampling: exact sizes, permutations, stability."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_checks import data_dir
from secmdm.operators import sampling
from secmdm.plans import jobs
from secmdm.plans.feeds import Feeds


def test_sequence_ids_are_gap_free_and_ordered(spark):
    out = jobs.sequence_ids(spark, data_dir("sf0.001")).collect()
    nums = sorted(int(r.seq_id.split("-")[1]) for r in out)
    assert nums == list(range(1, len(out) + 1))
    by_num = sorted(out, key=lambda r: int(r.seq_id.split("-")[1]))
    times = [r.ingest_time for r in by_num]
    known = [t for t in times if t is not None]
    assert known == sorted(known) and all(t is None for t in times[len(known):])


def test_sequence_ids_never_truncate(spark):
    df = spark.range(12).select(F.col("id").cast("string").alias("ingest_id"), F.lit(None).cast("timestamp").alias("ingest_time"))
    ids = {r.seq_id for r in sampling.sequence_ids(df, width=1).collect()}
    assert "ING-12" in ids and "ING-1" in ids


def test_shuffle_is_a_stable_permutation(spark):
    c = Feeds(spark, data_dir("sf0.01")).comments.select("comment_id")
    a = {r.comment_id: r.position for r in sampling.shuffle_rows(c, "comment_id", 7).collect()}
    b = {r.comment_id: r.position for r in sampling.shuffle_rows(c.repartition(5), "comment_id", 7).collect()}
    assert a == b and sorted(a.values()) == list(range(len(a)))
    fewer = c.where(F.col("comment_id") != min(a))
    sub = {r.comment_id: r.position for r in sampling.shuffle_rows(fewer, "comment_id", 7).collect()}
    assert sorted(sub, key=sub.get) == [k for k in sorted(a, key=a.get) if k != min(a)]


def test_fingerprint_is_injective_and_stable(spark):
    m = Feeds(spark, data_dir("sf0.01")).master
    cols = ["vendor", "cusip", "isin", "sedol", "symbol"]
    keyed = m.select(*cols, sampling.record_fingerprint(m).alias("k"))
    assert keyed.select(*cols).distinct().count() == keyed.select("k").distinct().count()
    assert keyed.select(*cols, "k").distinct().count() == keyed.select("k").distinct().count()
    again = m.repartition(7).select(*cols, sampling.record_fingerprint(m).alias("k"))
    assert keyed.distinct().exceptAll(again.distinct()).count() == 0
    # NULL and the empty string are different values.
    df = spark.createDataFrame([(None,), ("",)], "v string")
    assert df.select(sampling.record_fingerprint(df, ["v"]).alias("k")).distinct().count() == 2


def test_weighted_sample_is_exact_and_reproducible(spark):
    base = data_dir("sf0.01")
    a = jobs.weighted_sample_rows(spark, base, n=1000, seed=3)
    rows = a.collect()
    assert len(rows) == 1000
    b = jobs.weighted_sample_rows(spark, base, n=1000, seed=3).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b))


def test_weighted_resample_share_and_size(spark):
    base = data_dir("sf0.01")
    out = jobs.weighted_resample_rows(spark, base, n=20000, seed=5)
    rows = out.collect()
    assert len(rows) == 20000 and sorted(r.draw for r in rows) == list(range(20000))
    m = Feeds(spark, base).master
    w6 = m.where((F.col("region") == "EMEA") & (F.coalesce("is_adr", F.lit(False)) | F.coalesce("is_etf", F.lit(False)))).count()
    w1 = m.count() - w6
    expected = 6 * w6 / (6 * w6 + w1)
    share = sum(1 for r in rows if r.weight == 6.0) / len(rows)
    assert abs(share - expected) < 0.02


def test_resize_down_and_up(spark):
    base = data_dir("sf0.001")
    cols = ["portfolio_id", "date", "region", "sector_code", "exposure_usd", "golden_resolved", "sub_product"]
    h = Feeds(spark, base).holdings.select(*cols)
    n = h.count()
    down = jobs.resize_table(spark, base, n=n // 2, seed=1)
    assert down.count() == n // 2
    assert down.exceptAll(h).count() == 0
    up = jobs.resize_table(spark, base, n=n + 300, seed=1)
    assert up.count() == n + 300
    assert up.subtract(h).count() == 0
    assert h.exceptAll(up).count() == 0


def test_normalized_baskets_sum_to_one(spark):
    out = jobs.normalize_basket_weights(spark, data_dir("odd"))
    sums = out.where(F.col("normalized_weight").isNotNull()).groupBy("etf_isin", "date").agg(
        F.sum("normalized_weight").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)
    assert out.where(F.col("weight").isNull() & F.col("normalized_weight").isNotNull()).count() == 0


def test_samples_do_not_depend_on_the_file_layout(spark, tmp_path):
    """One file or seven, in another order: the same rows are drawn, and boosted classes more often."""
    from secmdm.plans import jobs

    one = data_dir("sf0.001")
    raw = spark.read.parquet(f"{one}/raw_security_master_ingest.parquet")
    raw.repartition(7, "symbol").write.parquet(str(tmp_path / "raw_security_master_ingest"))
    spark.read.parquet(f"{one}/raw_holdings_report.parquet").repartition(5, "date").write.parquet(str(tmp_path / "raw_holdings_report"))
    for job, n in ((jobs.weighted_sample_rows, 300), (jobs.weighted_resample_rows, 2000), (jobs.resize_table, 100)):
        a, b = (sorted(map(str, job(spark, base, n=n).collect())) for base in (one, str(tmp_path)))
        assert len(a) == n and a == b

    drawn = jobs.weighted_resample_rows(spark, one, n=20_000).groupBy("weight").count().collect()
    master = jobs.Feeds(spark, one).master.withColumn("w", sampling.incident_boost_weight()).groupBy("w").count().collect()
    total = sum(r["w"] * r["count"] for r in master)
    shares = {r["w"]: r["w"] * r["count"] / total for r in master}
    assert {r["weight"] for r in drawn} <= set(shares)
    for r in drawn:
        assert abs(r["count"] / 20_000 - shares[r["weight"]]) < 0.02
