"""Lineage completeness: the share of delivered records that carry lineage.

A record (``source_record_hash``) has lineage when a steward approved a comment on it, or
when two or more vendors delivered it.  Master rows are first reduced to one row per cell
and record, so what is shuffled to find its vendors and comments are distinct records, not deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from secmdm.functions.calendar import date_range
from secmdm.operators.quality import K
from secmdm.rules import DEFAULT_RULES, Rules
from secmdm.session import checkpoint_root

HASH = "source_record_hash"


def approved_records(comments: DataFrame) -> DataFrame:
    return comments.where(F.col("is_approved") & F.col(HASH).isNotNull()).select(HASH).distinct()


def scaffold(spark: SparkSession, master: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every calendar day times every region times every sub-product seen in the master.

    Regions and sub-products are standardised enums (three values each), so the distinct
    sets are bounded and safe to broadcast.
    """
    days = date_range(spark, rules.calendar_start, rules.calendar_end)
    regions = master.select("region").distinct()
    subs = master.select("sub_product").distinct()
    return days.crossJoin(F.broadcast(regions)).crossJoin(F.broadcast(subs))


def lineage_completeness(
    master: DataFrame,
    comments: DataFrame,
    rules: Rules = DEFAULT_RULES,
    denominator: str = "rows",
    record_key: str = HASH,
    record_map: DataFrame | None = None,
) -> DataFrame:
    """Dense daily percentage of records with lineage per date, region and sub-product.

    ``denominator='rows'`` divides by deliveries, so repeats lower the value; ``'records'``
    divides by distinct records.  Cells without data read 0.00.  The master is scanned once
    and reduced to (cell, record, vendor) counts, which are then dealt out by record: the
    multi-vendor test, the approved comments and the cell figures need no further shuffle of them.

    ``record_key`` names the master column that identifies a record (the vendor record hash
    by default).  With another key, such as a resolved entity id, ``record_map`` maps each
    record hash to that key so approved comments can be attributed; "two or more vendors"
    then means two or more vendors for the key.
    """
    spark = master.sparkSession
    base = master.groupBy(*K, F.col(record_key).alias("_rec"), "vendor").agg(F.count(F.lit(1)).alias("n"))
    # Dealt out by record for the window, the counts stay where they are for all steps up to the cells.
    record = Window.partitionBy("_rec")
    several = F.coalesce(F.min("vendor").over(record) != F.max("vendor").over(record), F.lit(False))
    per_record = base.withColumn("_several", several).groupBy(*K, "_rec", "_several").agg(F.sum("n").alias("n"))
    approved = approved_records(comments)
    if record_key != HASH:
        if record_map is None:
            raise ValueError("a record_key other than the record hash needs record_map")
        approved = approved.join(record_map.select(HASH, F.col(record_key).alias("_rec")), HASH).select("_rec")
    else:
        approved = approved.select(F.col(HASH).alias("_rec"))
    marked = per_record.join(approved.distinct().withColumn("_approved", F.lit(True)), "_rec", "left")
    # A NULL key never counts, and cells outside the calendar never meet the scaffold.
    with_lineage = F.count_if((F.col("_several") | F.col("_approved").isNotNull()) & F.col("_rec").isNotNull())
    if denominator == "rows":
        total = F.sum("n")
    elif denominator == "records":
        total = F.count_if(F.col("_rec").isNotNull())
    else:
        raise ValueError(f"denominator must be 'rows' or 'records', not {denominator!r}")
    # A few rows for each day, read three times below: for the regions, the sub-products and the figures.
    checkpoint_root(spark)
    found = marked.groupBy(*K).agg(total.alias("total"), with_lineage.alias("with_lineage")).checkpoint()
    key = F.struct(*[F.col(k) for k in K])
    stats = found.select(key.alias("_k"), "total", "with_lineage")
    cells = scaffold(spark, found, rules).withColumn("_k", key)
    out = cells.join(stats, "_k", "left")
    pct = F.expr("CAST(COALESCE(ROUND(try_divide(100.0 * with_lineage, total), 2), 0) AS DECIMAL(27,2))")
    return out.select(*K, pct.alias("lineage_completeness_pct"))
