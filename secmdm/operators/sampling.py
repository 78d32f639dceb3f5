"""Keys, numbering and reproducible sampling on any table.

Randomness comes from a hash of a row key and a seed, so a draw does not depend on
partitioning, file order or the run.  Global positions come from range partitioning plus
per-partition offsets: the offsets table has one row per partition, so it is broadcast
safely and no single task ever sees the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secmdm.session import checkpoint_root

TWO_53 = float(2**53)


def comment_sampler_weight(rules=None) -> Column:
    """Steward-comment sampling weight: x8 for EMEA from the sector cutoff, x3 for EMEA in the
    incident window (both can apply); NULL times keep the base weight."""
    from secmdm.rules import DEFAULT_RULES

    r = rules or DEFAULT_RULES
    t = F.col("ingest_time")
    emea = F.col("region") == "EMEA"
    after_cutoff = emea & (t >= F.lit(r.sector_cutoff.isoformat() + "T00:00:00Z").cast("timestamp"))
    in_incident = emea & t.between(
        F.lit(r.incident_start.isoformat() + "T00:00:00Z").cast("timestamp"),
        F.lit(r.incident_end.isoformat() + "T00:00:00Z").cast("timestamp"),
    )
    w = F.lit(1.0) * F.when(F.coalesce(after_cutoff, F.lit(False)), 8.0).otherwise(1.0)
    return w * F.when(F.coalesce(in_incident, F.lit(False)), 3.0).otherwise(1.0)


def incident_boost_weight(boost: float = 6.0) -> Column:
    """Delivery resampling weight: EMEA ADR or ETF rows count ``boost`` times."""
    hot = (F.col("region") == "EMEA") & (F.coalesce(F.col("is_adr"), F.lit(False)) | F.coalesce(F.col("is_etf"), F.lit(False)))
    return F.when(hot, F.lit(boost)).otherwise(F.lit(1.0))


def uniform(seed: int, *cols: Column | str) -> Column:
    """A uniform double in (0, 1) from a 64-bit hash of the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(TWO_53)


def _encode(c: str) -> Column:
    """Length-prefixed text of a value, with NULL distinct from the empty string."""
    v = F.col(c).cast("string")
    return F.when(v.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), F.length(v).cast("string"), F.lit(":"), v))


def record_fingerprint(df: DataFrame, cols=("vendor", "cusip", "isin", "sedol", "symbol"), prefix: str = "SRC-") -> Column:
    """Stable ``SRC-`` key of a tuple of columns: 120 bits of SHA-256 of an injective encoding, as digits."""
    h = F.sha2(F.concat(*[_encode(c) for c in cols]), 256)
    hi = F.lpad(F.conv(F.substring(h, 1, 15), 16, 10), 19, "0")
    lo = F.lpad(F.conv(F.substring(h, 16, 15), 16, 10), 19, "0")
    return F.concat(F.lit(prefix), hi, lo)


def global_positions(df: DataFrame, order: list[Column], partitions: int | None = None, name: str = "position") -> DataFrame:
    """Adds a 0-based position in the total order ``order`` without a single-task sort.

    Rows are range-partitioned on the order, sorted within partitions and numbered locally;
    each partition's offset is the sum of the earlier partitions' counts.  Ties in ``order``
    get consecutive positions in an unspecified order, so give a total order when it matters.
    Unless ``partitions`` is given, adaptive execution merges small neighbouring ranges.
    """
    spark = df.sparkSession
    keyed = df.withColumn("_sort", F.struct(*order))
    ranged = keyed.repartitionByRange(*([partitions] if partitions else []), "_sort").sortWithinPartitions("_sort")
    mono = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # monotonically_increasing_id puts the partition id in the upper 31 bits and the local index below.
    mono = mono.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    # Partition ids depend on the sampled range bounds; materialise once so the counts and the
    # numbered rows come from the same execution.
    checkpoint_root(spark)
    mono = mono.checkpoint()
    counts = mono.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, ["_off"])
    out = mono.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + F.col("_local"))
    return out.drop("_sort", "_pid", "_mid", "_local", "_off")


def sequence_ids(df: DataFrame, prefix: str = "ING", width: int = 7) -> DataFrame:
    """Gap-free ids in ingest-time order (NULL times last, then ingest_id), never truncated."""
    order = [F.col("ingest_time").isNull(), F.col("ingest_time"), F.col("ingest_id")]
    pos = global_positions(df.select("ingest_id", "ingest_time"), order, name="_pos")
    num = (F.col("_pos") + 1).cast("string")
    return pos.select(
        F.concat(F.lit(prefix + "-"), F.when(F.length(num) < width, F.lpad(num, width, "0")).otherwise(num)).alias("seq_id"),
        "ingest_id", "ingest_time",
    )


def shuffle_rows(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Reproducible permutation: position by hash of seed and key, ties by key.

    A row's rank depends only on its own key, so adding rows keeps the others' relative order.
    """
    order = [F.xxhash64(F.lit(seed), F.col(key)), F.col(key)]
    return global_positions(df, order)


def with_copy_number(df: DataFrame) -> DataFrame:
    """Adds ``_content``, a hash of the row, and ``_copy``, which numbers its identical copies from 1.

    Together they tell rows apart by what they hold, not by the file they lie in.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    content = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in df.columns])
    return counted.select(*df.columns, content.alias("_content"), F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))


def weighted_sample(df: DataFrame, weight: Column, n: int, seed: int, key: list[str]) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, as successive weighted draws.

    Efraimidis-Spirakis: each row gets ``-ln(u) / w`` and the n smallest are kept.  ``key``
    names columns that tell all rows apart, copies included, so that copies draw separately.
    The rows are numbered in key order with range partitioning and offsets, so no task holds
    n rows.
    """
    scored = df.withColumn("_w", weight.cast("double")).withColumn("_u", uniform(seed, *key))
    scored = scored.withColumn("_k", -F.log(F.col("_u")) / F.col("_w")).where(F.col("_w") > 0)
    ranked = global_positions(scored, [F.col("_k"), *[F.col(k) for k in key]], name="_p")
    chosen = ranked.where(F.col("_p") < n).drop("_p")
    return chosen.drop("_u", "_k").withColumnRenamed("_w", "weight")


def weighted_resample(df: DataFrame, weight: Column, n: int, seed: int, key: list[str], segments: int | None = None) -> DataFrame:
    """n independent draws with replacement, each row chosen with probability proportional to weight.

    Rows are laid on a line of cumulative weight (hash buckets, local prefix sums, bucket
    offsets) and draws ``spark.range(n)`` on the same line; a draw takes the last row that
    starts at or before it.  The line is cut into equal-weight segments: inside a segment,
    rows and draws are merged by one sorted window, and a draw that precedes every row of
    its segment takes the row carried in from earlier segments (a table of one row per
    segment).  A heavy row spanning many segments is therefore never copied, and neither
    it nor a large n concentrates in one task.
    """
    spark = df.sparkSession
    b = segments or max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cols = df.columns
    rows = df.withColumn("_w", weight.cast("double")).where(F.col("_w") > 0)
    rows = rows.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(k) for k in key]))
    rows = rows.withColumn("_bk", F.pmod(F.col("_h"), F.lit(b)))
    before = Window.partitionBy("_bk").orderBy("_h", *key).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_local", F.coalesce(F.sum("_w").over(before), F.lit(0.0)))
    totals = rows.groupBy("_bk").agg(F.sum("_w").alias("_bw"))
    offs = totals.select(
        "_bk",
        F.coalesce(F.sum("_bw").over(Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("_off"),
        F.sum("_bw").over(Window.partitionBy()).alias("_total"),
    )
    rows = rows.join(F.broadcast(offs), "_bk").withColumn("_pos", F.col("_off") + F.col("_local"))

    def segment(c: str) -> Column:
        return F.least(F.floor(F.col(c) / F.col("_total") * F.lit(b)), F.lit(b - 1)).cast("int")

    payload = F.struct(*[F.col(c) for c in cols], F.col("_w").alias("weight"))
    marks = rows.select(segment("_pos").alias("_seg"), "_pos", F.lit(0).alias("_kind"),
                        F.lit(None).cast("long").alias("draw"), payload.alias("_row"))
    total = offs.agg(F.max("_total").alias("_total"))
    draws = spark.range(n).select(F.col("id").alias("draw")).crossJoin(F.broadcast(total))
    draws = draws.withColumn("_pos", uniform(seed + 1, "draw") * F.col("_total"))
    draws = draws.select(segment("_pos").alias("_seg"), "_pos", F.lit(1).alias("_kind"), "draw",
                         F.lit(None).cast(marks.schema["_row"].dataType).alias("_row"))
    merged = marks.unionByName(draws)
    w = Window.partitionBy("_seg").orderBy("_pos", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = merged.withColumn("_pick", F.last("_row", ignorenulls=True).over(w))
    # Carry-in: the last-starting row of the nearest earlier segment that has rows.
    seg_last = marks.groupBy("_seg").agg(F.max_by("_row", "_pos").alias("_last"))
    all_segs = spark.range(b).select(F.col("id").cast("int").alias("_seg")).join(seg_last, "_seg", "left")
    carry = all_segs.select("_seg", F.last("_last", ignorenulls=True).over(
        Window.orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    picked = filled.where(F.col("_kind") == 1).join(F.broadcast(carry), "_seg", "left")
    picked = picked.select("draw", F.coalesce(F.col("_pick"), F.col("_carry")).alias("_r"))
    return picked.select("draw", "_r.*")


def resize(df: DataFrame, n: int, seed: int, key: list[str]) -> DataFrame:
    """Exactly n rows: a uniform sample without replacement, or every row plus uniform resampled copies."""
    spark = df.sparkSession
    rows = df.count()
    if n <= rows:
        order = [uniform(seed, *key), *[F.col(k) for k in key]]
        ranked = global_positions(df, order, name="_p")
        return ranked.where(F.col("_p") < n).drop("_p")
    ranked = global_positions(df, [F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), *[F.col(k) for k in key]], name="_p")
    extra = spark.range(n - rows).select(
        F.least(F.floor(uniform(seed + 7, "id") * F.lit(rows)).cast("long"), F.lit(rows - 1)).alias("_p")
    )
    pads = extra.join(ranked, "_p", "inner").drop("_p")
    return ranked.drop("_p").unionByName(pads)


def normalize_weights(df: DataFrame, by: list[str], weight: str = "weight", top_k: int = 3, boost: float = 1.8,
                      tie: list[str] | None = None) -> DataFrame:
    """Boosts each group's top-k weights, then rescales the group to sum to one.

    Rows with a NULL weight keep a NULL result; a group whose boosted sum is 0 gives NULL.
    """
    tie = tie or []
    known = F.col(weight).isNotNull()
    ranked = df.withColumn("_known", known).withColumn("_rank", F.row_number().over(
        Window.partitionBy(*by, "_known").orderBy(F.col(weight).desc(), *[F.col(t).asc() for t in tie])))
    boosted = F.when(F.col("_known") & (F.col("_rank") <= top_k), F.col(weight) * F.lit(boost)).otherwise(F.col(weight))
    ranked = ranked.withColumn("_b", boosted)
    total = F.sum("_b").over(Window.partitionBy(*by))
    out = ranked.withColumn("normalized_weight", F.when(total != 0, F.col("_b") / total))
    return out.drop("_known", "_rank", "_b")


# Reference SQL (DuckDB dialect) for the deterministic numbering and basket normalisation.

SEQUENCE_IDS_SQL = f"""
WITH m AS (FROM silver_security_master_ingest),
n AS (SELECT *, CAST(row_number() OVER (ORDER BY ingest_time NULLS LAST, ingest_id) AS VARCHAR) AS k FROM m)
SELECT 'ING-' || CASE WHEN length(k) < 7 THEN lpad(k, 7, '0') ELSE k END AS seq_id, ingest_id, ingest_time FROM n
"""

NORMALIZE_BASKET_WEIGHTS_SQL = f"""
WITH c AS (FROM silver_etf_constituents),
r AS (
  SELECT *, row_number() OVER (PARTITION BY etf_isin, date, weight IS NOT NULL
    ORDER BY weight DESC, constituent_isin ASC NULLS FIRST, constituent_id ASC NULLS FIRST) AS rn
  FROM c
),
b AS (SELECT *, CASE WHEN weight IS NOT NULL AND rn <= 3 THEN weight * 1.8 ELSE weight END AS boosted FROM r)
SELECT constituent_id, etf_isin, constituent_isin, date, weight,
  CASE WHEN sum(boosted) OVER (PARTITION BY etf_isin, date) <> 0
       THEN boosted / sum(boosted) OVER (PARTITION BY etf_isin, date) END AS normalized_weight
FROM b
"""
