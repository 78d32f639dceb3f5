"""Misclassified exposure: unresolved holdings in the incident window whose sector averages moved.

Holdings are summed once per day, region, sub-product, sector and resolution. Phase averages and
misclassified amounts both come from those sums, so rows are neither read twice nor joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from secmdm.functions.calendar import date_range, in_range
from secmdm.operators.quality import K
from secmdm.rules import DEFAULT_RULES, Rules
from secmdm.session import checkpoint_root

PHASE_KEYS = ("region", "sub_product", "sector_code")


def misclassified_cells(holdings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """``misclassified_amount`` per day, region, sub-product, sector and resolution.

    Exposure counts if it is unresolved, in the incident window, and the mean unresolved exposure
    of its region, sub-product and sector differs before and from the sector cutoff; else the
    amount is 0.0. NULL exposures add nothing, so a sum over nothing else is NULL. NULL dates lie before the cutoff, and rows without a sector never count. The
    window runs over the sums, of which a sector has a few for each day.
    """
    cells = holdings.groupBy(*K, "sector_code", "golden_resolved").agg(
        F.sum("exposure_usd").alias("usd"), F.count("exposure_usd").alias("n")
    )
    unresolved = F.col("golden_resolved") == F.lit(False)
    post = F.coalesce(F.col("date") >= F.lit(rules.sector_cutoff), F.lit(False))
    sector = Window.partitionBy(*PHASE_KEYS)

    def mean(when: F.Column) -> F.Column:
        total, n = (F.sum(F.when(unresolved & when, F.col(c))).over(sector) for c in ("usd", "n"))
        return F.coalesce(F.try_divide(total, n), F.lit(0.0))

    counts = (
        unresolved
        & in_range("date", rules.incident_start, rules.incident_end)
        & F.col("sector_code").isNotNull()
        & (F.col("post_avg") != F.col("pre_avg"))
    )
    amount = F.when(counts, F.col("usd")).otherwise(F.lit(0.0))
    return cells.select("*", mean(~post).alias("pre_avg"), mean(post).alias("post_avg")).select(
        *K, "sector_code", amount.alias("misclassified_amount")
    )


def exposure_impact(holdings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Daily misclassified exposure per date, region and sub-product; all-zero groups kept."""
    cells = misclassified_cells(holdings, rules)
    return cells.groupBy(*K).agg(F.sum("misclassified_amount").alias("misclassified_exposure_usd"))


def exposure_cumulative(impact: DataFrame) -> DataFrame:
    """Running total per region and sub-product in date order; missing dates are not filled.

    The window runs over the daily aggregate (days x regions x sub-products), not over rows.
    """
    w = Window.partitionBy("region", "sub_product").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return impact.select(
        *K, F.sum("misclassified_exposure_usd").over(w).alias("running_total_misclassified_usd")
    )


def exposure_impact_by_sector(holdings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The same amounts grouped by date, region and sector over the incident window."""
    cells = misclassified_cells(holdings, rules).where(in_range("date", rules.incident_start, rules.incident_end))
    return cells.groupBy("date", "region", "sector_code").agg(
        F.sum("misclassified_amount").alias("misclassified_exposure_usd")
    )


def exposure_impact_deduplicated(holdings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Exposure impact after collapsing rows equal in every column to one row."""
    return exposure_impact(holdings.dropDuplicates(), rules)


def exposure_materiality(by_sector: DataFrame, threshold: float = 1_000_000.0, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per region and sector: total, peak day and the day from which exposure stays below a threshold.

    The by-sector series is made dense over the window days; windows run over that small
    series (window days x observed region/sector pairs), never over holdings rows.
    """
    spark = by_sector.sparkSession
    # The series is small (window days x region/sector pairs) and read twice below, so it is
    # checkpointed once instead of being recomputed from the holdings by each read.
    checkpoint_root(spark)
    by_sector = by_sector.checkpoint()
    pk = ["region", "sector_code"]
    days = date_range(spark, rules.incident_start, rules.incident_end, "d")
    pairs = by_sector.select(F.col("region").alias("r"), F.col("sector_code").alias("s")).distinct()
    series = by_sector.select(
        F.col("date").alias("sd"), F.col("region").alias("sr"), F.col("sector_code").alias("ss"),
        F.col("misclassified_exposure_usd").alias("sv"),
    )
    dense = days.crossJoin(pairs).join(
        series, (F.col("d") == F.col("sd")) & F.col("r").eqNullSafe(F.col("sr")) & F.col("s").eqNullSafe(F.col("ss")),
        "left",
    ).select(
        F.col("d").alias("date"), F.col("r").alias("region"), F.col("s").alias("sector_code"),
        F.coalesce(F.col("sv"), F.lit(0.0)).alias("v"),
    )
    tail = Window.partitionBy(*pk).orderBy(F.col("date").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    peak_w = Window.partitionBy(*pk)
    first_peak = F.min(F.struct((-F.col("v")).alias("nv"), F.col("date").alias("d"))).over(peak_w)
    dense = dense.withColumn("tail_max", F.max("v").over(tail)).withColumn("_pk", first_peak)
    out = dense.groupBy(*pk).agg(
        F.sum("v").alias("total_usd"),
        F.first(F.col("_pk.d")).alias("peak_date"),
        (-F.first(F.col("_pk.nv"))).alias("peak_usd"),
        F.min(F.when((F.col("date") > F.col("_pk.d")) & (F.col("tail_max") < F.lit(threshold)), F.col("date"))).alias(
            "below_from"
        ),
    )
    return out.select(
        *pk, "total_usd", "peak_date", "peak_usd", "below_from",
        (F.col("peak_usd") >= F.lit(threshold)).alias("material"),
    )


# Reference SQL (DuckDB dialect).

EXPOSURE_MATERIALITY_SQL = f"""
WITH s AS (FROM exposure_impact_by_sector),
pairs AS (SELECT DISTINCT region, sector_code FROM s),
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-08-20', DATE '2025-09-13', INTERVAL 1 DAY) t(d)),
v AS (SELECT days.date, pairs.region, pairs.sector_code, COALESCE(s.misclassified_exposure_usd, 0) AS v
  FROM days CROSS JOIN pairs LEFT JOIN s ON s.date = days.date AND s.region = pairs.region
  AND s.sector_code IS NOT DISTINCT FROM pairs.sector_code),
t AS (SELECT *, max(v) OVER (PARTITION BY region, sector_code ORDER BY date DESC
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tail_max FROM v),
p AS (SELECT region, sector_code, sum(v) AS total_usd, max(v) AS peak_usd, arg_min(date, (-v, date)) AS peak_date
  FROM v GROUP BY ALL)
SELECT p.region, p.sector_code, p.total_usd, p.peak_date, p.peak_usd,
  (SELECT min(t.date) FROM t WHERE t.region = p.region AND t.sector_code IS NOT DISTINCT FROM p.sector_code
     AND t.date > p.peak_date AND t.tail_max < 1000000) AS below_from,
  p.peak_usd >= 1000000 AS material
FROM p
"""
