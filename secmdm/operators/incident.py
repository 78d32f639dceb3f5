"""Incident analysis over the daily quality series and the change log.

All series here are daily aggregates (calendar days x regions x sub-products, or x scopes),
so their size is bounded by the calendar, not by the deliveries.  Windows and calendar
cross joins run on these small frames only.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from secmdm.functions.calendar import date_range, in_range
from secmdm.operators.quality import K, QUALITY_DAILY_SQL
from secmdm.operators.reports import GOLD_VENDOR_CHANGES_SQL
from secmdm.rules import DEFAULT_RULES, Rules
from secmdm.session import checkpoint_root

SCOPES = ("EMEA", "US", "APAC")


def materialise_series(daily: DataFrame) -> DataFrame:
    """Checkpoints a daily series read several times by one analysis.

    The series is small at any scale (calendar days x regions x sub-products), while each
    lazy read would recompute it from the delivery rows; one reliable checkpoint in the
    shared folder makes every later read a scan of a few thousand rows.
    """
    checkpoint_root(daily.sparkSession)
    return daily.checkpoint()


def dense_daily(daily: DataFrame, measure: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The measure over every calendar day x region x sub-product of ``daily``, missing cells 0."""
    spark = daily.sparkSession
    days = date_range(spark, rules.calendar_start, rules.calendar_end)
    regions = daily.select("region").distinct()
    subs = daily.select("sub_product").distinct()
    cells = days.crossJoin(F.broadcast(regions)).crossJoin(F.broadcast(subs))
    vals = daily.where(F.col("date").isNotNull()).select(*K, F.col(measure).alias("value"))
    return cells.join(vals, list(K), "left").select(*K, F.coalesce(F.col("value"), F.lit(0)).alias("value"))


def spike_vs_baseline(daily: DataFrame, measure: str = "identifier_conflict_events",
                      baseline_start: date = date(2025, 8, 1), baseline_end: date = date(2025, 8, 19),
                      factor: float = 2.0, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each region and sub-product against its baseline mean: peak, ratio and days above factor x mean."""
    dense = dense_daily(materialise_series(daily), measure, rules)
    g = ["region", "sub_product"]
    base = dense.where(in_range("date", baseline_start, baseline_end)).groupBy(*g).agg(
        F.avg(F.col("value").cast("double")).alias("baseline_mean")
    )
    after = dense.where(F.col("date") > F.lit(baseline_end)).join(base, g, "left")
    above = F.col("value") > F.lit(factor) * F.col("baseline_mean")
    stats = after.groupBy(*g).agg(
        F.min(F.struct((-F.col("value")).alias("nv"), F.col("date").alias("d"))).alias("pk"),
        F.min(F.when(above, F.col("date"))).alias("first_day_above"),
        F.max(F.when(above, F.col("date"))).alias("last_day_above"),
        F.count_if(above).alias("days_above"),
    )
    out = base.join(stats, g, "full")
    peak_value = (-F.col("pk.nv")).cast("bigint")
    return out.select(
        *g, "baseline_mean",
        F.col("pk.d").alias("peak_date"), peak_value.alias("peak_value"),
        F.when(F.col("baseline_mean") != 0, peak_value / F.col("baseline_mean")).alias("peak_ratio"),
        "first_day_above", "last_day_above",
        F.coalesce(F.col("days_above"), F.lit(0)).cast("bigint").alias("days_above"),
    )


def contribution_ranking(daily: DataFrame, start: date = date(2025, 8, 20), end: date = date(2025, 9, 12)) -> DataFrame:
    """Share and rank of each region and sub-product in duplicates and mapping issues.

    The ranking window has no partition, but it runs over at most regions x sub-products rows.
    """
    g = ["region", "sub_product"]
    sums = daily.where(in_range("date", start, end)).groupBy(*g).agg(
        F.sum("duplicate_candidates").cast("bigint").alias("duplicates"),
        F.sum("adr_etf_mapping_issues").cast("bigint").alias("mapping_issues"),
    )
    whole = Window.partitionBy()
    d_tot = F.sum("duplicates").over(whole)
    m_tot = F.sum("mapping_issues").over(whole)
    return sums.select(
        *g, "duplicates", "mapping_issues",
        F.when(d_tot != 0, F.col("duplicates") / d_tot).alias("duplicate_share"),
        F.when(m_tot != 0, F.col("mapping_issues") / m_tot).alias("mapping_share"),
        F.rank().over(Window.orderBy(F.col("duplicates").desc())).alias("duplicate_rank"),
        F.rank().over(Window.orderBy(F.col("mapping_issues").desc())).alias("mapping_rank"),
    )


def scope_series(daily: DataFrame, measure: str = "identifier_conflict_events", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The measure per calendar day for each region scope and for ALL regions, missing days 0."""
    spark = daily.sparkSession
    days = date_range(spark, rules.calendar_start, rules.calendar_end)
    scopes = spark.createDataFrame([(s,) for s in (*SCOPES, "ALL")], "scope string")
    per_region = daily.where(F.col("date").isNotNull()).groupBy("date", F.col("region").alias("scope")).agg(
        F.sum(measure).alias("y")
    )
    everything = daily.where(F.col("date").isNotNull()).groupBy("date").agg(F.sum(measure).alias("y")).withColumn(
        "scope", F.lit("ALL")
    )
    vals = per_region.unionByName(everything)
    cells = days.crossJoin(F.broadcast(scopes))
    return cells.join(vals, ["date", "scope"], "left").select(
        "date", "scope", F.coalesce(F.col("y"), F.lit(0)).cast("bigint").alias("y")
    )


def change_scope_key(c: str = "scope_region") -> F.Column:
    """A change's region scope, case folded; anything but a region means all regions."""
    v = F.upper(F.trim(F.col(c)))
    return F.when(v.isin(*SCOPES), v).otherwise(F.lit("ALL"))


def change_window_means(changes: DataFrame, daily: DataFrame, days: int = 7, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean daily conflicts in each change's scope over ``days`` days before and from the change."""
    keys = ["change_date", "vendor", "change_type", "scope_region", "module"]
    distinct_changes = changes.where(F.col("change_date").isNotNull()).select(*keys).distinct()
    daily = materialise_series(daily)
    offsets = distinct_changes.withColumn("scope", change_scope_key()).withColumn(
        "offset", F.explode(F.sequence(F.lit(-days), F.lit(days - 1)))
    ).withColumn("date", F.date_add(F.to_date("change_date"), F.col("offset")))
    series = scope_series(daily, "identifier_conflict_events", rules)
    # Offsets outside the calendar find no series row and drop out of the means.
    joined = offsets.join(series, ["date", "scope"], "left")
    out = joined.groupBy(*keys).agg(
        F.avg(F.when(F.col("offset") < 0, F.col("y").cast("double"))).alias("before_mean"),
        F.avg(F.when(F.col("offset") >= 0, F.col("y").cast("double"))).alias("after_mean"),
    )
    return out.withColumn("delta", F.col("after_mean") - F.col("before_mean"))


def change_conflict_lag_correlation(changes: DataFrame, daily: DataFrame, max_lag: int = 7,
                                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pearson correlation of a change-day indicator with conflicts ``lag`` days later, per scope."""
    spark = daily.sparkSession
    series = materialise_series(scope_series(materialise_series(daily), "identifier_conflict_events", rules))
    scopes = spark.createDataFrame([(s,) for s in (*SCOPES, "ALL")], "scope string")
    dated = changes.where(F.col("change_date").isNotNull()).select(
        F.to_date("change_date").alias("date"), change_scope_key().alias("k")
    ).distinct()
    # A region-scoped change marks its own scope; any other scope marks every scope.
    marks = dated.crossJoin(F.broadcast(scopes)).where((F.col("k") == F.col("scope")) | (F.col("k") == "ALL")).select(
        "date", "scope"
    ).distinct().withColumn("x", F.lit(1))
    x = series.select("date", "scope").join(marks, ["date", "scope"], "left").select(
        "date", "scope", F.coalesce(F.col("x"), F.lit(0)).cast("double").alias("x")
    )
    lags = spark.range(0, max_lag + 1).select(F.col("id").cast("int").alias("lag"))
    xl = x.crossJoin(F.broadcast(lags)).withColumn("target", F.date_add(F.col("date"), F.col("lag")))
    y = series.select(F.col("date").alias("target"), "scope", F.col("y").cast("double").alias("y"))
    pairs = xl.join(y, ["target", "scope"], "inner")
    stats = pairs.groupBy("scope", "lag").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_samp("x", "y").alias("cov"),
        F.stddev_samp("x").alias("sx"),
        F.stddev_samp("y").alias("sy"),
    )
    corr = F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.col("cov") / (F.col("sx") * F.col("sy")))
    return stats.select("scope", "lag", "pairs", corr.alias("correlation"))


def daily_quality_with_changes(daily: DataFrame, changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per calendar day: summed quality measures next to the changes logged that day."""
    spark = daily.sparkSession
    days = date_range(spark, rules.calendar_start, rules.calendar_end)
    q = daily.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.sum("identifier_conflict_events").alias("conflicts"),
        F.sum("duplicate_candidates").alias("duplicates"),
        F.sum("adr_etf_mapping_issues").alias("mapping_issues"),
    )
    ch = changes.where(F.col("change_date").isNotNull()).withColumn("date", F.to_date("change_date"))
    key = F.concat_ws("|", "vendor", "change_type", "scope_region", "module")
    codes = F.filter(F.split(F.coalesce(F.col("error_codes"), F.lit("")), ","), lambda s: s != "")
    c = ch.groupBy("date").agg(
        F.count(F.lit(1)).alias("changes"),
        F.array_sort(F.collect_set(key)).alias("change_keys"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(codes)))).alias("error_codes"),
    )
    out = days.join(q, "date", "left").join(c, "date", "left")
    empty = F.array().cast("array<string>")
    return out.select(
        "date",
        F.coalesce(F.col("conflicts"), F.lit(0)).cast("bigint").alias("conflicts"),
        F.coalesce(F.col("duplicates"), F.lit(0)).cast("bigint").alias("duplicates"),
        F.coalesce(F.col("mapping_issues"), F.lit(0)).cast("bigint").alias("mapping_issues"),
        F.coalesce(F.col("changes"), F.lit(0)).cast("bigint").alias("changes"),
        F.coalesce(F.col("change_keys"), empty).alias("change_keys"),
        F.coalesce(F.col("error_codes"), empty).alias("error_codes"),
    )


def vendor_scope_error_codes(changes: DataFrame) -> DataFrame:
    """Error codes cited per week, vendor and scope: mentions and distinct changes citing them."""
    codes = changes.select(
        "week_start", "vendor", "scope_region", "change_time", "change_type", "module", "notes",
        F.explode(F.split(F.col("error_codes"), ",")).alias("code"),
    ).where(F.col("code") != "")
    return codes.groupBy("week_start", "vendor", "scope_region", "code").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct(F.struct("change_time", "change_type", "module", "notes")).alias("distinct_changes"),
    )


def error_code_trail(changes: DataFrame, comments: DataFrame, pattern: str = r"MDM-[A-Z]{2,3}-[0-9]{4}") -> DataFrame:
    """Each error code with the vendor changes that cite it and the steward comments that use it.

    Repeated log entries of one change count once, and so does a code named twice in one text.
    """
    def codes(text: str) -> F.Column:
        return F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 0))).alias("code")

    entry = ["change_time", "vendor", "change_type", "scope_region", "module", "notes"]
    cited = changes.select(*entry).distinct().select("change_time", "vendor", codes("notes")).groupBy("code").agg(
        F.count(F.lit(1)).alias("changes"), F.min("change_time").alias("first_change"),
        F.max("change_time").alias("last_change"), F.array_sort(F.collect_set("vendor")).alias("vendors"),
    )
    used = comments.select("comment_time", "is_approved", codes("reason_code")).groupBy("code").agg(
        F.count(F.lit(1)).alias("comments"), F.count_if("is_approved").alias("approved"),
        F.min("comment_time").alias("first_comment"), F.max("comment_time").alias("last_comment"),
    )
    return cited.join(used, "code", "full").select(
        "code", F.coalesce("changes", F.lit(0)).alias("changes"), "first_change", "last_change",
        F.coalesce("vendors", F.array().cast("array<string>")).alias("vendors"),
        F.coalesce("comments", F.lit(0)).alias("comments"), F.coalesce("approved", F.lit(0)).alias("approved"),
        "first_comment", "last_comment",
    )


def steward_override_summary(comments: DataFrame, start: date = date(2025, 8, 20), end: date = date(2025, 9, 12)) -> DataFrame:
    """Comments per window flag, attribute, reason and status with records, stewards and EMEA share."""
    flagged = comments.withColumn("in_window", F.coalesce(in_range("date", start, end), F.lit(False)))
    return flagged.groupBy("in_window", "attribute_name", "reason_code", "approval_status").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("source_record_hash").alias("records"),
        F.count_distinct("user_id").alias("stewards"),
        F.count_if(F.col("region") == "EMEA").alias("emea_comments"),
    )


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their names.

CONTRIBUTION_RANKING_SQL = f"""
WITH q AS ({QUALITY_DAILY_SQL}),
s AS (
  SELECT region, sub_product, CAST(sum(duplicate_candidates) AS BIGINT) AS duplicates,
    CAST(sum(adr_etf_mapping_issues) AS BIGINT) AS mapping_issues
  FROM q WHERE date BETWEEN DATE '2025-08-20' AND DATE '2025-09-12' GROUP BY ALL
)
SELECT region, sub_product, duplicates, mapping_issues,
  CASE WHEN sum(duplicates) OVER () <> 0 THEN duplicates / sum(duplicates) OVER () END AS duplicate_share,
  CASE WHEN sum(mapping_issues) OVER () <> 0 THEN mapping_issues / sum(mapping_issues) OVER () END AS mapping_share,
  CAST(rank() OVER (ORDER BY duplicates DESC) AS INTEGER) AS duplicate_rank,
  CAST(rank() OVER (ORDER BY mapping_issues DESC) AS INTEGER) AS mapping_rank
FROM s
"""

VENDOR_SCOPE_ERROR_CODES_SQL = f"""
WITH c AS (FROM silver_vendor_change_log),
e AS (SELECT *, unnest(string_split(error_codes, ',')) AS code FROM c WHERE error_codes IS NOT NULL)
SELECT week_start, vendor, scope_region, code, CAST(count(*) AS BIGINT) AS mentions,
  CAST(count(DISTINCT (change_time, change_type, module, notes)) AS BIGINT) AS distinct_changes
FROM e WHERE code <> '' GROUP BY ALL
"""

STEWARD_OVERRIDE_SUMMARY_SQL = f"""
WITH c AS (FROM silver_steward_commentary)
SELECT COALESCE(date BETWEEN DATE '2025-08-20' AND DATE '2025-09-12', false) AS in_window,
  attribute_name, reason_code, approval_status, CAST(count(*) AS BIGINT) AS comments,
  CAST(count(DISTINCT source_record_hash) AS BIGINT) AS records, CAST(count(DISTINCT user_id) AS BIGINT) AS stewards,
  CAST(count(*) FILTER (WHERE region = 'EMEA') AS BIGINT) AS emea_comments
FROM c GROUP BY ALL
"""

_CALENDAR_DAYS = "SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-05-01', DATE '2025-11-07', INTERVAL 1 DAY) t(d)"

SPIKE_VS_BASELINE_SQL = f"""
WITH q AS ({QUALITY_DAILY_SQL}),
cells AS (SELECT c.date, r.region, s.sub_product FROM ({_CALENDAR_DAYS}) c
  CROSS JOIN (SELECT DISTINCT region FROM q) r CROSS JOIN (SELECT DISTINCT sub_product FROM q) s),
v AS (SELECT cells.*, COALESCE(q.identifier_conflict_events, 0) AS value FROM cells
  LEFT JOIN q ON cells.date = q.date AND cells.region = q.region AND cells.sub_product = q.sub_product),
b AS (SELECT region, sub_product, avg(value) AS baseline_mean FROM v
  WHERE date BETWEEN DATE '2025-08-01' AND DATE '2025-08-19' GROUP BY ALL),
a AS (SELECT v.*, b.baseline_mean FROM v JOIN b USING (region, sub_product) WHERE v.date > DATE '2025-08-19'),
p AS (SELECT region, sub_product, arg_min(date, (-value, date)) AS peak_date, max(value) AS peak_value,
  min(date) FILTER (WHERE value > 2.0 * baseline_mean) AS first_day_above,
  max(date) FILTER (WHERE value > 2.0 * baseline_mean) AS last_day_above,
  count(*) FILTER (WHERE value > 2.0 * baseline_mean) AS days_above
  FROM a GROUP BY ALL)
SELECT b.region, b.sub_product, b.baseline_mean, p.peak_date, CAST(p.peak_value AS BIGINT) AS peak_value,
  CASE WHEN b.baseline_mean <> 0 THEN p.peak_value / b.baseline_mean END AS peak_ratio,
  p.first_day_above, p.last_day_above, CAST(p.days_above AS BIGINT) AS days_above
FROM b JOIN p USING (region, sub_product)
"""

_SCOPE_SERIES = f"""
SELECT c.date, s.scope, COALESCE(y.y, 0) AS y FROM ({_CALENDAR_DAYS}) c
CROSS JOIN (VALUES ('EMEA'), ('US'), ('APAC'), ('ALL')) s(scope)
LEFT JOIN (
  SELECT date, region AS scope, sum(identifier_conflict_events) AS y FROM ({QUALITY_DAILY_SQL}) WHERE date IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT date, 'ALL', sum(identifier_conflict_events) FROM ({QUALITY_DAILY_SQL}) WHERE date IS NOT NULL GROUP BY ALL
) y ON c.date = y.date AND s.scope = y.scope
"""

CHANGE_WINDOW_MEANS_SQL = f"""
WITH g AS ({GOLD_VENDOR_CHANGES_SQL}),
ch AS (SELECT DISTINCT change_date, vendor, change_type, scope_region, module FROM g WHERE change_date IS NOT NULL),
k AS (SELECT *, CASE WHEN upper(trim(scope_region)) IN ('EMEA', 'US', 'APAC') THEN upper(trim(scope_region))
  ELSE 'ALL' END AS scope FROM ch),
o AS (SELECT k.*, off, CAST(change_date AS DATE) + CAST(off AS INTEGER) AS date FROM k, range(-7, 7) t(off)),
s AS ({_SCOPE_SERIES})
SELECT o.change_date, o.vendor, o.change_type, o.scope_region, o.module,
  avg(s.y) FILTER (WHERE o.off < 0) AS before_mean, avg(s.y) FILTER (WHERE o.off >= 0) AS after_mean,
  avg(s.y) FILTER (WHERE o.off >= 0) - avg(s.y) FILTER (WHERE o.off < 0) AS delta
FROM o LEFT JOIN s ON o.date = s.date AND o.scope = s.scope GROUP BY ALL
"""

CHANGE_CONFLICT_LAG_CORRELATION_SQL = f"""
WITH g AS ({GOLD_VENDOR_CHANGES_SQL}),
ch AS (SELECT DISTINCT CAST(change_date AS DATE) AS date, CASE WHEN upper(trim(scope_region)) IN ('EMEA', 'US', 'APAC')
  THEN upper(trim(scope_region)) ELSE 'ALL' END AS k FROM g WHERE change_date IS NOT NULL),
s AS ({_SCOPE_SERIES}),
x AS (SELECT s.date, s.scope, CASE WHEN EXISTS (SELECT 1 FROM ch WHERE ch.date = s.date AND (ch.k = s.scope OR ch.k = 'ALL'))
  THEN 1.0 ELSE 0.0 END AS x FROM s),
pairs AS (SELECT x.scope, lag, x.x, CAST(s.y AS DOUBLE) AS y FROM x, range(0, 8) l(lag)
  JOIN s ON s.scope = x.scope AND s.date = x.date + CAST(lag AS INTEGER))
SELECT scope, CAST(lag AS INTEGER) AS lag, CAST(count(*) AS BIGINT) AS pairs,
  CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END
    AS correlation
FROM pairs GROUP BY ALL
"""

DAILY_QUALITY_WITH_CHANGES_SQL = f"""
WITH q AS ({QUALITY_DAILY_SQL}), g AS ({GOLD_VENDOR_CHANGES_SQL}),
qs AS (SELECT date, sum(identifier_conflict_events) AS c, sum(duplicate_candidates) AS d,
  sum(adr_etf_mapping_issues) AS m FROM q WHERE date IS NOT NULL GROUP BY date),
cs AS (SELECT CAST(change_date AS DATE) AS date, count(*) AS n,
  list_sort(list(DISTINCT concat_ws('|', vendor, change_type, scope_region, module))) AS keys FROM g
  WHERE change_date IS NOT NULL GROUP BY 1),
es AS (SELECT date, list_sort(list(DISTINCT code)) AS codes FROM (
  SELECT CAST(change_date AS DATE) AS date, unnest(string_split(error_codes, ',')) AS code FROM g
  WHERE change_date IS NOT NULL AND error_codes IS NOT NULL) WHERE code <> '' GROUP BY date)
SELECT c.date, CAST(COALESCE(qs.c, 0) AS BIGINT) AS conflicts, CAST(COALESCE(qs.d, 0) AS BIGINT) AS duplicates,
  CAST(COALESCE(qs.m, 0) AS BIGINT) AS mapping_issues, CAST(COALESCE(cs.n, 0) AS BIGINT) AS changes,
  COALESCE(cs.keys, []::VARCHAR[]) AS change_keys, COALESCE(es.codes, []::VARCHAR[]) AS error_codes
FROM ({_CALENDAR_DAYS}) c LEFT JOIN qs USING (date) LEFT JOIN cs USING (date) LEFT JOIN es USING (date)
"""
