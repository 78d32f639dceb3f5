"""Master-quality measures per date, region and sub-product, and true identifier discordance.

The daily measures are computed in one pass and one shuffle over the master: ISIN and CUSIP are
stacked into one (field, value) column and grouped with the daily key.  Whether a group shows more than one
ticker or vendor is read from the smallest and largest 128-bit hash of its values: numbers
are combined map-side in one level of hash aggregation, while distinct counts of two columns
would first copy every row for each, and ``min``/``max`` of text would sort every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secmdm.functions.cleanse import blank_as_null, has_value
from secmdm.functions.calendar import week_start
from secmdm.operators.silver import COMBO_KEYS, combo_key

K = ("date", "region", "sub_product")
ID_FIELDS = ("cusip", "isin", "sedol")


def _differs(value: Column) -> Column:
    """Aggregate: whether ``value`` takes more than one value, NULL not being one."""
    halves = [F.when(value.isNotNull(), F.xxhash64(F.lit(seed), value)) for seed in (0, 1)]
    low, high = (F.min(h) != F.max(h) for h in halves)
    return F.coalesce(low | high, F.lit(False))


def _once(master: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows per daily key that are in a discordant ISIN group, a discordant CUSIP group or both."""
    shapes = master.groupBy(*K, "isin", "cusip").agg(F.count(F.lit(1)).alias("n"))
    hits = groups.where("discordant").select(F.struct(*K, "field", "value").alias("_g"), F.lit(True).alias("_hit"))
    for field in ("isin", "cusip"):
        key = F.struct(*K, F.lit(field).alias("field"), F.col(field).alias("value"))
        shapes = shapes.withColumn("_g", key).join(hits, "_g", "left").withColumnRenamed("_hit", f"_hit_{field}").drop("_g")
    return shapes.where("_hit_isin or _hit_cusip").groupBy(F.struct(*K).alias("_k")).agg(F.sum("n").alias("_once"))


def quality_daily(master: DataFrame, conflict: str = "identifier_conflict_flag", count_once: bool = False) -> DataFrame:
    """Daily conflict rows, duplicate candidates and ADR/ETF mapping issues per daily key.

    Duplicate candidates are the rows in ISIN groups, plus the rows in CUSIP groups, that show more
    than one non-empty ticker and more than one vendor; rows without a date are none.  A row can count
    twice; ``count_once=True`` counts it once.  ``conflict`` names the boolean column that marks a
    conflict row.
    """
    flag = F.col(conflict)
    mapping = F.col("adr_mapping_issue_flag") | ((F.col("sub_product") == "etf") & flag)
    # A third entry without a field stands for the row itself: conflicts and mapping issues are counted on it.
    ids = [F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in ("isin", "cusip")]
    itself = F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("value"))
    stacked = master.select(
        *K, blank_as_null("bloomberg_ticker").alias("ticker"), "vendor", flag.alias("_conflict"), mapping.alias("_mapping"),
        F.inline(F.array(*ids, itself)),
    ).where(F.col("field").isNull() | has_value("value"))
    row = F.col("field").isNull()
    groups = stacked.groupBy(*K, "field", "value").agg(
        F.count(F.lit(1)).alias("n"),
        (_differs(F.when(~row, F.col("ticker"))) & _differs(F.when(~row, F.col("vendor")))).alias("discordant"),
        F.count_if(row & F.col("_conflict")).alias("conflicts"),
        F.count_if(row & F.col("_mapping")).alias("mappings"),
    )
    daily = groups.groupBy(*K).agg(
        F.sum("conflicts").alias("identifier_conflict_events"),
        F.sum(F.when(F.col("discordant") & F.col("date").isNotNull(), F.col("n")).otherwise(0)).alias("duplicate_candidates"),
        F.sum("mappings").alias("adr_etf_mapping_issues"),
    )
    if count_once:
        daily = daily.withColumn("_k", F.struct(*K)).join(_once(master, groups), "_k", "left").withColumn(
            "duplicate_candidates", F.when(F.col("date").isNull(), 0).otherwise(F.coalesce("_once", F.lit(0))).cast("bigint"))
    return daily.select(*K, "identifier_conflict_events", "duplicate_candidates", "adr_etf_mapping_issues")


def quality_weekly(daily: DataFrame) -> DataFrame:
    """Weekly sums of the three daily measures by Monday week, region and sub-product."""
    return daily.groupBy(
        week_start(F.col("date")).alias("week_start"), "region", "sub_product"
    ).agg(
        F.sum("identifier_conflict_events").cast("bigint").alias("weekly_identifier_conflicts"),
        F.sum("duplicate_candidates").cast("bigint").alias("weekly_duplicate_candidates"),
        F.sum("adr_etf_mapping_issues").cast("bigint").alias("weekly_mapping_issues"),
    )


def _stack_ids(master: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    pairs = [F.struct(F.lit(f).alias("field"), blank_as_null(f).alias("value")) for f in ID_FIELDS]
    return master.select(*keep, F.explode(F.array(*pairs)).alias("id")).select(*keep, "id.field", "id.value")


def identifier_discordance(master: DataFrame) -> DataFrame:
    """Date, issuer and class groups (NULLs equal) whose rows disagree on CUSIP, ISIN or SEDOL.

    One row per group and field with more than one distinct non-empty value.
    """
    stacked = _stack_ids(master, COMBO_KEYS)
    per_value = stacked.groupBy(*COMBO_KEYS, "field", "value").agg(F.count(F.lit(1)).alias("n"))
    per_field = per_value.groupBy(*COMBO_KEYS, "field").agg(
        F.count("value").alias("distinct_values"),
        F.sort_array(F.collect_list("value")).alias("id_values"),
        F.sum("n").alias("rows"),
    )
    return per_field.where(F.col("distinct_values") > 1).select(
        *COMBO_KEYS, "field", "distinct_values", "id_values", F.col("rows").cast("bigint").alias("rows")
    )


def discordant_groups(master: DataFrame) -> DataFrame:
    """The (date, issuer, class) keys with disagreeing identifiers in any field."""
    differing = [_differs(blank_as_null(f)).alias(f"_{f}") for f in ID_FIELDS]
    groups = master.groupBy(*COMBO_KEYS).agg(*differing)
    return groups.where(" or ".join(f"_{f}" for f in ID_FIELDS)).select(*COMBO_KEYS)


def conflict_resolution_latency(master: DataFrame) -> DataFrame:
    """Days until the identifiers of a discordant day, issuer and class agree again.

    A conflict ends on the next day on which the issuer and class were delivered without any
    disagreement; both measures are NULL if there is none. One row per region and sub-product of
    the group. The window runs over the delivery days of an issuer and class, not over deliveries.
    """
    days = master.where(F.col("date").isNotNull()).groupBy(*COMBO_KEYS).agg(
        *[F.count_distinct(blank_as_null(f)).alias(f) for f in ID_FIELDS])
    fields = F.array_compact(F.array(*[F.when(F.col(f) > 1, F.lit(f)) for f in ID_FIELDS]))
    later = Window.partitionBy("issuer_name", "share_class").orderBy(F.col("date").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    days = days.select(*COMBO_KEYS, fields.alias("fields")).withColumn(
        "agreed_on", F.min(F.when(F.size("fields") == 0, F.col("date"))).over(later))
    conflicts = days.where(F.size("fields") > 0).select(combo_key().alias("_combo"), "fields", "agreed_on")
    parts = master.groupBy(*COMBO_KEYS, "region", "sub_product").agg(F.count(F.lit(1)).alias("rows"))
    return parts.withColumn("_combo", combo_key()).join(conflicts, "_combo").select(
        *COMBO_KEYS, "region", "sub_product", "fields", "rows", "agreed_on",
        F.datediff("agreed_on", "date").alias("days_to_agree"),
    )


def with_discordant_flag(master: DataFrame, name: str = "discordant_conflict_flag") -> DataFrame:
    """Marks each master row whose day, issuer and class group has disagreeing identifiers."""
    groups = discordant_groups(master).select(combo_key().alias("_combo")).withColumn("_hit", F.lit(True))
    out = master.withColumn("_combo", combo_key()).join(groups, "_combo", "left")
    return out.withColumn(name, F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit", "_combo")


def quality_daily_discordant(master: DataFrame) -> DataFrame:
    """Daily quality counts where a conflict means disagreeing identifiers."""
    return quality_daily(with_discordant_flag(master), conflict="discordant_conflict_flag")


# Reference SQL (DuckDB dialect) for the daily and weekly measures, built on the silver SQL.

QUALITY_DAILY_SQL = f"""
WITH m AS (FROM silver_security_master_ingest),
daily AS (
  SELECT date, region, sub_product,
    count(*) FILTER (WHERE identifier_conflict_flag) AS c,
    count(*) FILTER (WHERE adr_mapping_issue_flag OR (sub_product = 'etf' AND identifier_conflict_flag)) AS a
  FROM m GROUP BY date, region, sub_product
),
by_isin AS (
  SELECT date, region, sub_product, count(*) AS n FROM m
  WHERE isin IS NOT NULL AND isin <> '' GROUP BY date, region, sub_product, isin
  HAVING count(DISTINCT NULLIF(bloomberg_ticker, '')) > 1 AND count(DISTINCT vendor) > 1
),
by_cusip AS (
  SELECT date, region, sub_product, count(*) AS n FROM m
  WHERE cusip IS NOT NULL AND cusip <> '' GROUP BY date, region, sub_product, cusip
  HAVING count(DISTINCT NULLIF(bloomberg_ticker, '')) > 1 AND count(DISTINCT vendor) > 1
),
d AS (
  SELECT date, region, sub_product, sum(n) AS n
  FROM (SELECT * FROM by_isin UNION ALL SELECT * FROM by_cusip) GROUP BY date, region, sub_product
)
SELECT daily.date, daily.region, daily.sub_product,
  CAST(daily.c AS BIGINT) AS identifier_conflict_events,
  CAST(COALESCE(d.n, 0) AS BIGINT) AS duplicate_candidates,
  CAST(daily.a AS BIGINT) AS adr_etf_mapping_issues
FROM daily LEFT JOIN d ON daily.date = d.date AND daily.region = d.region AND daily.sub_product = d.sub_product
"""

QUALITY_WEEKLY_SQL = f"""
WITH q AS ({QUALITY_DAILY_SQL})
SELECT date_trunc('week', date)::TIMESTAMP AS week_start, region, sub_product,
  CAST(sum(identifier_conflict_events) AS BIGINT) AS weekly_identifier_conflicts,
  CAST(sum(duplicate_candidates) AS BIGINT) AS weekly_duplicate_candidates,
  CAST(sum(adr_etf_mapping_issues) AS BIGINT) AS weekly_mapping_issues
FROM q GROUP BY 1, 2, 3
"""

IDENTIFIER_DISCORDANCE_SQL = f"""
WITH m AS (FROM silver_security_master_ingest),
ids AS (
  SELECT date, issuer_name, share_class, 'cusip' AS field, NULLIF(cusip, '') AS value FROM m
  UNION ALL SELECT date, issuer_name, share_class, 'isin', NULLIF(isin, '') FROM m
  UNION ALL SELECT date, issuer_name, share_class, 'sedol', NULLIF(sedol, '') FROM m
),
g AS (SELECT date, issuer_name, share_class, count(*) AS rows FROM m GROUP BY ALL),
f AS (
  SELECT date, issuer_name, share_class, field, count(DISTINCT value) AS distinct_values,
    list_sort(list(DISTINCT value) FILTER (WHERE value IS NOT NULL)) AS id_values
  FROM ids GROUP BY ALL HAVING count(DISTINCT value) > 1
)
SELECT f.date, f.issuer_name, f.share_class, f.field, CAST(f.distinct_values AS BIGINT) AS distinct_values,
  f.id_values, CAST(g.rows AS BIGINT) AS rows
FROM f JOIN g ON f.date IS NOT DISTINCT FROM g.date AND f.issuer_name IS NOT DISTINCT FROM g.issuer_name
  AND f.share_class IS NOT DISTINCT FROM g.share_class
"""

QUALITY_DAILY_DISCORDANT_SQL = f"""
WITH m0 AS (FROM silver_security_master_ingest),
disc AS (
  SELECT date, issuer_name, share_class FROM m0 GROUP BY ALL
  HAVING count(DISTINCT NULLIF(cusip, '')) > 1 OR count(DISTINCT NULLIF(isin, '')) > 1
      OR count(DISTINCT NULLIF(sedol, '')) > 1
),
m AS (
  SELECT m0.* REPLACE (EXISTS (SELECT 1 FROM disc d WHERE d.date IS NOT DISTINCT FROM m0.date
      AND d.issuer_name IS NOT DISTINCT FROM m0.issuer_name
      AND d.share_class IS NOT DISTINCT FROM m0.share_class) AS identifier_conflict_flag)
  FROM m0
),
daily AS (
  SELECT date, region, sub_product,
    count(*) FILTER (WHERE identifier_conflict_flag) AS c,
    count(*) FILTER (WHERE adr_mapping_issue_flag OR (sub_product = 'etf' AND identifier_conflict_flag)) AS a
  FROM m GROUP BY date, region, sub_product
),
by_isin AS (
  SELECT date, region, sub_product, count(*) AS n FROM m
  WHERE isin IS NOT NULL AND isin <> '' GROUP BY date, region, sub_product, isin
  HAVING count(DISTINCT NULLIF(bloomberg_ticker, '')) > 1 AND count(DISTINCT vendor) > 1
),
by_cusip AS (
  SELECT date, region, sub_product, count(*) AS n FROM m
  WHERE cusip IS NOT NULL AND cusip <> '' GROUP BY date, region, sub_product, cusip
  HAVING count(DISTINCT NULLIF(bloomberg_ticker, '')) > 1 AND count(DISTINCT vendor) > 1
),
d AS (
  SELECT date, region, sub_product, sum(n) AS n
  FROM (SELECT * FROM by_isin UNION ALL SELECT * FROM by_cusip) GROUP BY date, region, sub_product
)
SELECT daily.date, daily.region, daily.sub_product,
  CAST(daily.c AS BIGINT) AS identifier_conflict_events,
  CAST(COALESCE(d.n, 0) AS BIGINT) AS duplicate_candidates,
  CAST(daily.a AS BIGINT) AS adr_etf_mapping_issues
FROM daily LEFT JOIN d ON daily.date = d.date AND daily.region = d.region AND daily.sub_product = d.sub_product
"""
