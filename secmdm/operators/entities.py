"""Entity resolution and golden records.

Vendor rows carry an identifier tuple (cusip, isin, sedol).  Distinct tuples are the graph's
nodes; two tuples link when at least ``min_shared`` positions hold equal values, so one
corrupt field does not split a security.  Links are never formed pairwise: each block of
tuples that share a choice of ``min_shared`` values is linked to its smallest member (a
star), and connected components follow by iterated min-label propagation with pointer
jumping.  Each round is a join and an aggregate over tuples, checkpointed to the shared
checkpoint folder so the lineage stays short; the job raises if it does not converge.
"""

from __future__ import annotations

from datetime import timedelta
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from secmdm.functions.cleanse import blank_as_null, has_value
from secmdm.functions.groups import with_group_figures
from secmdm.operators.quality import ID_FIELDS, QUALITY_DAILY_SQL, discordant_groups
from secmdm.operators.silver import combo_key
from secmdm.operators.sampling import global_positions
from secmdm.rules import DEFAULT_RULES, Rules
from secmdm.session import checkpoint_root

HASH = "source_record_hash"
GOLDEN_ATTRS = ("cusip", "isin", "sedol", "issuer_name", "share_class", "sector_code", "region")


def with_tuple(master: DataFrame) -> DataFrame:
    """Master rows with empty identifiers as NULL and the tuple's member key; all-NULL tuples dropped."""
    df = master
    for f in ID_FIELDS:
        df = df.withColumn(f"_t_{f}", blank_as_null(f))
    df = df.where(F.coalesce(*[F.col(f"_t_{f}") for f in ID_FIELDS]).isNotNull())
    key = F.concat_ws("|", *[F.coalesce(F.col(f"_t_{f}"), F.lit("")) for f in ID_FIELDS])
    return df.withColumn("member_key", key)


def _star_edges(nodes: DataFrame, min_shared: int) -> DataFrame:
    """(src, dst) node-id edges linking every tuple to the smallest tuple of each block it is in."""
    edges = None
    for subset in combinations(ID_FIELDS, min_shared):
        cols = [f"_t_{f}" for f in subset]
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        block = with_group_figures(nodes.where(present), cols, F.min("node_id").alias("dst"))
        e = block.select(F.col("node_id").alias("src"), "dst").where(F.col("src") != F.col("dst"))
        edges = e if edges is None else edges.unionByName(e)
    return edges.distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest reachable key per node, by min-label propagation with pointer jumping.

    ``nodes`` has a long ``node_id``; ``edges`` has ``src`` and ``dst`` ids.  Returns
    (node_id, label).  Each round is one aggregate over (node, candidate label) rows that
    also carries the node's previous label, so convergence is checked by scanning the
    checkpointed round, without another join.  Raises ``RuntimeError`` when ``max_rounds``
    pass without convergence.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = both.checkpoint()
    labels = nodes.select(F.col("node_id").alias("node"), F.col("node_id").alias("label")).checkpoint()
    for _ in range(max_rounds):
        own = labels.select("node", "label", F.col("label").alias("prev"))
        # Propagate: each node takes the smallest label among its neighbours.
        via_edges = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label", F.lit(None).cast("long").alias("prev")
        )
        # Jump: each node takes its label's label.
        jump = labels.alias("a").join(labels.alias("b"), F.col("a.label") == F.col("b.node")).select(
            F.col("a.node").alias("node"), F.col("b.label").alias("label"), F.lit(None).cast("long").alias("prev")
        )
        new = own.unionByName(via_edges).unionByName(jump).groupBy("node").agg(
            F.min("label").alias("label"), F.max("prev").alias("prev")
        )
        new = new.checkpoint()
        labels = new.select("node", "label")
        if new.where(F.col("label") != F.col("prev")).limit(1).count() == 0:
            return labels.select(F.col("node").alias("node_id"), "label")
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def resolve_entities(master: DataFrame, min_shared: int = 2, max_rounds: int = 60) -> DataFrame:
    """One row per distinct identifier tuple with its entity id and the rows that carry it."""
    if not 1 <= min_shared <= len(ID_FIELDS):
        raise ValueError("min_shared must be between 1 and 3")
    rows = with_tuple(master)
    nodes = rows.groupBy(*[f"_t_{f}" for f in ID_FIELDS], "member_key").agg(F.count(F.lit(1)).alias("rows"))
    # Number the tuples in member-key order: the smallest id is the smallest key, and the
    # propagation rounds aggregate and join longs instead of text.
    nodes = global_positions(nodes, [F.col("member_key")], name="node_id")
    edges = _star_edges(nodes, min_shared)
    comps = connected_components(nodes, edges, max_rounds)
    keys = nodes.select(F.col("node_id").alias("label"), F.col("member_key").alias("entity_id"))
    out = nodes.join(comps, "node_id", "inner").join(keys, "label", "inner")
    return out.select(
        *[F.col(f"_t_{f}").alias(f) for f in ID_FIELDS], "entity_id", F.col("rows").cast("bigint").alias("rows"),
    )


#: What golden records, their lineage and the entity counts read of a delivery.
ATTACHED_COLUMNS = ("vendor", "ingest_time", "date", "is_adr", "is_etf", HASH, *GOLDEN_ATTRS)


def attach_entities(master: DataFrame, entities: DataFrame, how: str = "inner") -> DataFrame:
    """Master rows with the entity of their tuple.

    Rows with all-NULL tuples have no entity: they drop out, or keep NULL with ``how="left"``.

    The tuple is joined as one struct key (NULL fields equal), one row per key on the
    entity side, so adaptive execution can split a hot tuple on the master side.
    """
    rows = master.withColumn("_tk", F.struct(*[blank_as_null(f).alias(f) for f in ID_FIELDS]))
    ent = entities.select(F.struct(*ID_FIELDS).alias("_tk"), "entity_id")
    return rows.join(ent, "_tk", how).drop("_tk")


def first_dates(master: DataFrame) -> DataFrame:
    """The earliest date of each identifier tuple: all that ``first_seen`` needs of the deliveries."""
    return master.groupBy(*ID_FIELDS).agg(F.min("date").alias("date"))


def merge_deliveries(master: DataFrame) -> DataFrame:
    """Deliveries that differ in their time at most as one row: how many there are, and the latest time.

    Golden records, their lineage and overrides give the same from these rows as from the deliveries.
    """
    return master.groupBy("vendor", "is_adr", "is_etf", HASH, *GOLDEN_ATTRS).agg(
        F.count(F.lit(1)).alias("deliveries"), F.max("ingest_time").alias("ingest_time"))


def vendor_rank(rules: Rules) -> F.Column:
    rank = F.lit(len(rules.vendor_priority))
    for i, v in reversed(list(enumerate(rules.vendor_priority))):
        rank = F.when(F.col("vendor") == v, F.lit(i)).otherwise(rank)
    return rank


def golden_records(attached: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One consolidated record per entity.

    Per attribute: the value on most rows; ties to the value whose best vendor ranks first,
    then to the latest delivery, then to the smallest value.  Deliveries that agree on all
    attributes are merged before the attributes are taken apart.  ``attached`` holds deliveries, or
    rows of ``merge_deliveries``.
    """
    n = F.col("deliveries") if "deliveries" in attached.columns else F.lit(1)

    def rows_where(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, n).otherwise(0))

    pairs = [F.struct(F.lit(a).alias("attr"), blank_as_null(F.col(a).cast("string")).alias("value")) for a in GOLDEN_ATTRS]
    shapes = attached.groupBy("entity_id", *GOLDEN_ATTRS).agg(
        F.sum(n).alias("n"), F.min(vendor_rank(rules)).alias("vr"), F.max("ingest_time").alias("t")
    )
    long = shapes.select("entity_id", "n", "vr", "t", F.explode(F.array(*pairs)).alias("p"))
    per_value = long.where(F.col("p.value").isNotNull()).groupBy("entity_id", "p.attr", "p.value").agg(
        F.sum("n").alias("n"), F.min("vr").alias("vr"), F.max("t").alias("t")
    )
    neg_t = F.coalesce(-F.unix_micros(F.col("t")), F.lit(2**62))
    chosen = per_value.groupBy("entity_id", "attr").agg(
        F.min(F.struct((-F.col("n")).alias("nn"), F.col("vr"), neg_t.alias("nt"), F.col("value"))).alias("best")
    )
    wide = chosen.groupBy("entity_id").pivot("attr", list(GOLDEN_ATTRS)).agg(F.first("best.value"))
    flags = attached.groupBy("entity_id").agg(
        rows_where(F.col("is_adr")).alias("adr_t"), rows_where(~F.col("is_adr")).alias("adr_f"),
        rows_where(F.col("is_etf")).alias("etf_t"), rows_where(~F.col("is_etf")).alias("etf_f"),
        F.sum(n).alias("source_rows"),
        F.count_distinct("vendor").alias("vendors"),
        F.count_distinct(HASH).alias("records"),
    )
    out = flags.join(wide, "entity_id", "left")

    def majority(t: str, f: str) -> F.Column:
        return F.when((F.col(t) + F.col(f)) == 0, F.lit(None).cast("boolean")).otherwise(F.col(t) >= F.col(f))

    return out.select(
        "entity_id", *[F.col(a).cast("string").alias(a) for a in GOLDEN_ATTRS],
        majority("adr_t", "adr_f").alias("is_adr"), majority("etf_t", "etf_f").alias("is_etf"),
        F.col("source_rows").cast("bigint"), F.col("vendors").cast("bigint"), F.col("records").cast("bigint"),
    )


def record_entities(attached: DataFrame) -> DataFrame:
    """Distinct (record hash, entity) pairs: the entities of the rows carrying each hash."""
    return attached.where(F.col(HASH).isNotNull()).select(HASH, "entity_id").distinct()


OVERRIDE_ATTRS = ("issuer_name", "share_class", "sector_code", "is_adr")


def override_comments(comments: DataFrame, as_of: str | None = None) -> DataFrame:
    """The steward comments that can replace a golden value: approved, dated and with a valid new value."""
    c = comments.where(
        F.col("is_approved") & F.col("comment_time").isNotNull() & F.col("attribute_name").isin(*OVERRIDE_ATTRS)
    )
    if as_of is not None:
        c = c.where(F.col("comment_time") <= F.lit(as_of).cast("timestamp"))
    return c.where((F.col("attribute_name") != "is_adr") | F.lower(F.col("new_value")).isin("true", "false"))


def apply_overrides(golden: DataFrame, attached: DataFrame, comments: DataFrame, as_of: str | None = None) -> DataFrame:
    """The latest approved steward comment per entity and attribute replaces the golden value."""
    linked = override_comments(comments, as_of).join(record_entities(attached), HASH, "inner")
    latest = linked.groupBy("entity_id", "attribute_name").agg(
        F.max_by("new_value", F.struct("comment_time", "comment_id")).alias("new_value")
    )
    # The pivot carries a struct so a latest comment whose new value is NULL still counts as
    # an override (the value becomes NULL) and is told apart from "no comment".
    wide = latest.groupBy("entity_id").pivot("attribute_name", list(OVERRIDE_ATTRS)).agg(
        F.first(F.struct(F.col("new_value").alias("v")))
    )
    wide = wide.select("entity_id", *[F.col(a).alias(f"_o_{a}") for a in OVERRIDE_ATTRS])
    out = golden.join(wide, "entity_id", "left")

    def chosen(a: str, golden_value: F.Column, new_value: F.Column) -> F.Column:
        return F.when(F.col(f"_o_{a}").isNotNull(), new_value).otherwise(golden_value)

    replaced = F.array(*[F.when(F.col(f"_o_{a}").isNotNull(), F.lit(a)) for a in OVERRIDE_ATTRS])
    return out.select(
        "entity_id",
        chosen("issuer_name", F.col("issuer_name"), F.col("_o_issuer_name.v")).alias("issuer_name"),
        chosen("share_class", F.col("share_class"), F.col("_o_share_class.v")).alias("share_class"),
        chosen("sector_code", F.col("sector_code"), F.col("_o_sector_code.v")).alias("sector_code"),
        chosen("is_adr", F.col("is_adr"), F.lower(F.col("_o_is_adr.v")) == "true").alias("is_adr"),
        F.array_sort(F.filter(replaced, lambda x: x.isNotNull())).alias("overridden"),
    )


LINEAGE_ATTRS = ("issuer_name", "share_class", "sector_code")


def attribute_lineage(golden: DataFrame, attached: DataFrame, comments: DataFrame) -> DataFrame:
    """Per golden value: supporting vendors and records, and the ordered comment trail.

    ``golden`` is read twice, so pass a stored or checkpointed one.
    """
    g_long = golden.select(
        "entity_id",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("golden_value")) for a in LINEAGE_ATTRS])).alias("p"),
    ).select("entity_id", "p.attribute", "p.golden_value")
    values = golden.select("entity_id", *[F.col(a).alias(f"_golden_{a}") for a in LINEAGE_ATTRS])
    distinct = attached.select("entity_id", "vendor", HASH, *LINEAGE_ATTRS).distinct().join(values, "entity_id")
    agreeing = F.array_compact(F.array(*[F.when(F.col(a) == F.col(f"_golden_{a}"), F.lit(a)) for a in LINEAGE_ATTRS]))
    support = distinct.select("entity_id", "vendor", HASH, F.explode(agreeing).alias("attribute")).groupBy("entity_id", "attribute").agg(
        F.array_sort(F.collect_set("vendor")).alias("supporting_vendors"),
        F.array_sort(F.collect_set(HASH)).alias("source_hashes"),
    )
    trail = comments.where(F.col("attribute_name").isin(*LINEAGE_ATTRS)).join(record_entities(attached), HASH, "inner")
    order = F.struct(F.col("comment_time").isNull().alias("late"), F.col("comment_time").alias("t"),
                     F.col("comment_id").alias("id"))
    trail = trail.groupBy("entity_id", F.col("attribute_name").alias("attribute")).agg(
        F.transform(F.array_sort(F.collect_list(order)), lambda s: s["id"]).alias("comment_ids")
    )
    out = g_long.join(support, ["entity_id", "attribute"], "left").join(trail, ["entity_id", "attribute"], "left")
    empty = F.array().cast("array<string>")
    return out.select(
        "entity_id", "attribute", "golden_value",
        F.coalesce("supporting_vendors", empty).alias("supporting_vendors"),
        F.coalesce("source_hashes", empty).alias("source_hashes"),
        F.coalesce("comment_ids", empty).alias("comment_ids"),
    )


def entity_summary(master: DataFrame, attached: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Counts on resolved entities: all, multi-vendor, conflicted in the last N days, records per entity."""
    latest = master.agg(F.max("date").alias("latest"))
    per_entity = attached.groupBy("entity_id").agg((F.count_distinct("vendor") >= 2).alias("multi"))
    groups = discordant_groups(master)
    recent = attached.crossJoin(F.broadcast(latest)).where(
        (F.col("date") >= F.date_sub(F.col("latest"), rules.kpi_days - 1)) & (F.col("date") <= F.col("latest"))
    )
    g = groups.select(combo_key().alias("_combo"))
    hit = recent.withColumn("_combo", combo_key()).join(g, "_combo", "left_semi")
    conflicted = hit.select("entity_id").distinct().agg(F.count(F.lit(1)).alias("conflicted_last_30d"))
    counts = per_entity.agg(F.count(F.lit(1)).alias("entities"), F.count_if("multi").alias("multi_vendor_entities"))
    records = master.agg(F.count_distinct(HASH).alias("_records"))
    out = counts.crossJoin(conflicted).crossJoin(records)
    return out.select(
        F.col("entities").cast("bigint"), F.col("multi_vendor_entities").cast("bigint"),
        F.col("conflicted_last_30d").cast("bigint"),
        F.when(F.col("entities") > 0, F.col("_records") / F.col("entities")).alias("records_per_entity"),
    )


def entity_crosswalk(master: DataFrame, entities: DataFrame) -> DataFrame:
    """One row per vendor record: its security, main vendor, first and last delivery.

    The security is that of most deliveries of the record, and so is the vendor; ties go to the
    smallest. A record whose deliveries carry no identifier has no security. Deliveries of a record with the
    same vendor and identifiers are merged before they meet their security.
    """
    recorded = master.where(F.col(HASH).isNotNull())
    shapes = recorded.groupBy(HASH, "vendor", *ID_FIELDS).agg(
        F.count(F.lit(1)).alias("n"), F.min("ingest_time").alias("first"), F.max("ingest_time").alias("last"))
    parts = attach_entities(shapes, entities, "left").groupBy(HASH, "entity_id", "vendor").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))

    def most(column: str) -> F.Column:
        return F.min(F.when(F.col(column).isNotNull(), F.struct(-F.col(f"_{column}_rows"), column)))[column].alias(column)

    for column in ("entity_id", "vendor"):
        parts = parts.withColumn(f"_{column}_rows", F.sum("n").over(Window.partitionBy(HASH, column)))
    found = parts.groupBy(HASH).agg(
        most("entity_id"), F.count_distinct("entity_id").alias("entities"), most("vendor"),
        F.min("first").alias("first_delivery"), F.max("last").alias("last_delivery"))
    deliveries = recorded.groupBy(HASH).agg(F.count_distinct("ingest_id").alias("deliveries"))
    return found.join(deliveries, HASH, "left")


def vendor_accuracy(golden: DataFrame, attached: DataFrame, vendor: str = "vendor") -> DataFrame:
    """How often each vendor fills an attribute, and matches the golden record, per week.

    ``vendor`` names the column of ``attached`` that holds the vendor to score.
    """
    shapes = attached.groupBy("week_start", F.col(vendor).alias("vendor"), "entity_id", *GOLDEN_ATTRS).agg(
        F.count(F.lit(1)).alias("n"))
    values = golden.select("entity_id", *[F.col(a).alias(f"_golden_{a}") for a in GOLDEN_ATTRS])

    def rows_where(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0)))

    scores = [
        F.struct(
            F.lit(a).alias("attribute"), F.sum("n").alias("deliveries"), rows_where(has_value(a)).alias("filled"),
            rows_where(has_value(a) & (F.col(a) == F.col(f"_golden_{a}"))).alias("matching"),
        )
        for a in GOLDEN_ATTRS
    ]
    weekly = shapes.join(values, "entity_id").groupBy("week_start", "vendor").agg(F.array(*scores).alias("scores"))
    return weekly.select("week_start", "vendor", F.inline("scores")).select(
        "*", (F.col("filled") / F.col("deliveries")).alias("fill_rate"),
        F.when(F.col("filled") > 0, F.col("matching") / F.col("filled")).alias("accuracy"),
    )


def first_seen(attached: DataFrame) -> DataFrame:
    return attached.groupBy("entity_id").agg(F.min("date").alias("first_date"))


def duplicate_ratio_by_period(master: DataFrame, entities: DataFrame, periods) -> DataFrame:
    """Rows, distinct tuples and entities per period, and tuples per entity."""
    spark = master.sparkSession
    p = spark.createDataFrame(list(periods), "period string, start date, end date")
    rows = with_tuple(master).select("date", *[f"_t_{f}" for f in ID_FIELDS], "member_key")
    all_rows = master.select("date")
    cond = (F.col("date") >= F.col("start")) & (F.col("date") <= F.col("end"))
    per_period_rows = all_rows.join(F.broadcast(p), cond).groupBy("period").agg(F.count(F.lit(1)).alias("rows"))
    ent = entities.select(F.concat_ws("|", *[F.coalesce(F.col(f), F.lit("")) for f in ID_FIELDS]).alias("member_key"),
                          "entity_id")
    tagged = rows.join(F.broadcast(p), cond).select("period", "member_key").distinct().join(ent, "member_key", "left")
    stats = tagged.groupBy("period").agg(
        F.count(F.lit(1)).alias("tuples"), F.count_distinct("entity_id").alias("entities")
    )
    out = p.join(per_period_rows, "period", "left").join(stats, "period", "left")
    return out.select(
        "period",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("tuples", F.lit(0)).cast("bigint").alias("tuples"),
        F.coalesce("entities", F.lit(0)).cast("bigint").alias("entities"),
        F.when(F.col("entities") > 0, F.col("tuples") / F.col("entities")).alias("tuples_per_entity"),
    )


def fix_effect(daily: DataFrame, lineage: DataFrame, attached: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Conflicts, lineage and newly seen entities before and after the matching-rule fix."""
    spark = daily.sparkSession
    fix = rules.fix_date
    periods = [("before", rules.calendar_start, fix - timedelta(days=1)), ("after", fix, rules.calendar_end)]
    p = spark.createDataFrame(periods, "period string, start date, end date").withColumn(
        "days", (F.datediff("end", "start") + 1).cast("bigint"))
    cond = (F.col("date") >= F.col("start")) & (F.col("date") <= F.col("end"))
    conf = daily.join(F.broadcast(p), cond).groupBy("period").agg(F.sum("identifier_conflict_events").alias("c"))
    lin = lineage.join(F.broadcast(p), cond).groupBy("period").agg(
        F.avg(F.col("lineage_completeness_pct").cast("double")).alias("avg_lineage_pct"))
    new = first_seen(attached).withColumnRenamed("first_date", "date").join(F.broadcast(p), cond).groupBy(
        "period").agg(F.count(F.lit(1)).alias("new_entities"))
    out = p.join(conf, "period", "left").join(lin, "period", "left").join(new, "period", "left")
    return out.select(
        "period", "days",
        (F.coalesce(F.col("c"), F.lit(0)) / F.col("days")).alias("avg_daily_conflicts"),
        "avg_lineage_pct",
        F.coalesce(F.col("new_entities"), F.lit(0)).cast("bigint").alias("new_entities"),
    )


# Reference SQL (DuckDB dialect).  Components come from a recursive CTE over all tuple links,
# a different method from the star edges and label propagation above.

_ENTITY_CTES = f"""
m AS (FROM silver_security_master_ingest),
t AS (SELECT *, NULLIF(cusip, '') AS tc, NULLIF(isin, '') AS ti, NULLIF(sedol, '') AS ts FROM m),
nodes AS (
  SELECT tc, ti, ts, concat(COALESCE(tc, ''), '|', COALESCE(ti, ''), '|', COALESCE(ts, '')) AS k, count(*) AS rows
  FROM t WHERE COALESCE(tc, ti, ts) IS NOT NULL GROUP BY tc, ti, ts
),
links AS (
  SELECT a.k AS src, b.k AS dst FROM nodes a JOIN nodes b ON a.tc = b.tc AND a.ti = b.ti
  UNION SELECT a.k, b.k FROM nodes a JOIN nodes b ON a.tc = b.tc AND a.ts = b.ts
  UNION SELECT a.k, b.k FROM nodes a JOIN nodes b ON a.ti = b.ti AND a.ts = b.ts
),
reach(node, origin) AS (
  SELECT k, k FROM nodes
  UNION SELECT l.dst, r.origin FROM reach r JOIN links l ON l.src = r.node
),
ent AS (
  SELECT n.tc, n.ti, n.ts, n.k, n.rows, min(r.origin) AS entity_id
  FROM nodes n JOIN reach r ON r.node = n.k GROUP BY n.tc, n.ti, n.ts, n.k, n.rows
),
att AS (
  SELECT t.*, ent.entity_id FROM t JOIN ent ON t.tc IS NOT DISTINCT FROM ent.tc AND t.ti IS NOT DISTINCT FROM ent.ti
    AND t.ts IS NOT DISTINCT FROM ent.ts
)"""

RESOLVE_ENTITIES_SQL = f"""
WITH RECURSIVE {_ENTITY_CTES}
SELECT tc AS cusip, ti AS isin, ts AS sedol, entity_id, CAST(rows AS BIGINT) AS rows FROM ent
"""

_GOLDEN_CTES = f"""{_ENTITY_CTES},
long AS (
  SELECT entity_id, 'cusip' AS attr, NULLIF(cusip, '') AS value, vendor, ingest_time FROM att
  UNION ALL SELECT entity_id, 'isin', NULLIF(isin, ''), vendor, ingest_time FROM att
  UNION ALL SELECT entity_id, 'sedol', NULLIF(sedol, ''), vendor, ingest_time FROM att
  UNION ALL SELECT entity_id, 'issuer_name', NULLIF(issuer_name, ''), vendor, ingest_time FROM att
  UNION ALL SELECT entity_id, 'share_class', NULLIF(share_class, ''), vendor, ingest_time FROM att
  UNION ALL SELECT entity_id, 'sector_code', NULLIF(sector_code, ''), vendor, ingest_time FROM att
  UNION ALL SELECT entity_id, 'region', NULLIF(region, ''), vendor, ingest_time FROM att
),
pv AS (
  SELECT entity_id, attr, value, count(*) AS n,
    min(CASE vendor WHEN 'bloomberg' THEN 0 WHEN 'factset' THEN 1 ELSE 2 END) AS vr, max(ingest_time) AS lt
  FROM long WHERE value IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT entity_id, attr, value FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id, attr ORDER BY n DESC, vr ASC, lt DESC NULLS LAST, value ASC) AS rn
    FROM pv) WHERE rn = 1
),
golden AS (
  SELECT a.entity_id,
    max(b.value) FILTER (WHERE b.attr = 'cusip') AS cusip, max(b.value) FILTER (WHERE b.attr = 'isin') AS isin,
    max(b.value) FILTER (WHERE b.attr = 'sedol') AS sedol,
    max(b.value) FILTER (WHERE b.attr = 'issuer_name') AS issuer_name,
    max(b.value) FILTER (WHERE b.attr = 'share_class') AS share_class,
    max(b.value) FILTER (WHERE b.attr = 'sector_code') AS sector_code,
    max(b.value) FILTER (WHERE b.attr = 'region') AS region
  FROM (SELECT DISTINCT entity_id FROM att) a LEFT JOIN best b ON a.entity_id = b.entity_id GROUP BY a.entity_id
),
flags AS (
  SELECT entity_id,
    CASE WHEN count(is_adr) = 0 THEN NULL ELSE count(*) FILTER (WHERE is_adr) >= count(*) FILTER (WHERE NOT is_adr) END AS is_adr,
    CASE WHEN count(is_etf) = 0 THEN NULL ELSE count(*) FILTER (WHERE is_etf) >= count(*) FILTER (WHERE NOT is_etf) END AS is_etf,
    CAST(count(*) AS BIGINT) AS source_rows, CAST(count(DISTINCT vendor) AS BIGINT) AS vendors,
    CAST(count(DISTINCT source_record_hash) AS BIGINT) AS records
  FROM att GROUP BY entity_id
),
gr AS (SELECT golden.*, flags.* EXCLUDE (entity_id) FROM golden JOIN flags USING (entity_id))"""

GOLDEN_RECORDS_SQL = f"""
WITH RECURSIVE {_GOLDEN_CTES}
SELECT entity_id, cusip, isin, sedol, issuer_name, share_class, sector_code, region, is_adr, is_etf,
  source_rows, vendors, records FROM gr
"""

_COMMENTS_CTE = f"c AS (FROM silver_steward_commentary)"

APPLY_STEWARD_OVERRIDES_SQL = f"""
WITH RECURSIVE {_GOLDEN_CTES}, {_COMMENTS_CTE},
he AS (SELECT DISTINCT source_record_hash, entity_id FROM att WHERE source_record_hash IS NOT NULL),
ok AS (
  SELECT he.entity_id, c.attribute_name, c.new_value, c.comment_time, c.comment_id FROM c JOIN he USING (source_record_hash)
  WHERE c.is_approved AND c.comment_time IS NOT NULL
    AND c.attribute_name IN ('issuer_name', 'share_class', 'sector_code', 'is_adr')
    AND (c.attribute_name <> 'is_adr' OR lower(c.new_value) IN ('true', 'false'))
),
latest AS (
  SELECT entity_id, attribute_name, arg_max(new_value, (comment_time, comment_id)) AS v FROM ok GROUP BY ALL
)
SELECT gr.entity_id,
  CASE WHEN bool_or(l.attribute_name = 'issuer_name') THEN max(l.v) FILTER (WHERE l.attribute_name = 'issuer_name')
       ELSE any_value(gr.issuer_name) END AS issuer_name,
  CASE WHEN bool_or(l.attribute_name = 'share_class') THEN max(l.v) FILTER (WHERE l.attribute_name = 'share_class')
       ELSE any_value(gr.share_class) END AS share_class,
  CASE WHEN bool_or(l.attribute_name = 'sector_code') THEN max(l.v) FILTER (WHERE l.attribute_name = 'sector_code')
       ELSE any_value(gr.sector_code) END AS sector_code,
  CASE WHEN bool_or(l.attribute_name = 'is_adr') THEN lower(max(l.v) FILTER (WHERE l.attribute_name = 'is_adr')) = 'true'
       ELSE any_value(gr.is_adr) END AS is_adr,
  COALESCE(list_sort(list(l.attribute_name) FILTER (WHERE l.attribute_name IS NOT NULL)), []::VARCHAR[]) AS overridden
FROM gr LEFT JOIN latest l USING (entity_id) GROUP BY gr.entity_id
"""

ATTRIBUTE_LINEAGE_SQL = f"""
WITH RECURSIVE {_GOLDEN_CTES}, {_COMMENTS_CTE},
g AS (
  SELECT entity_id, 'issuer_name' AS attribute, issuer_name AS golden_value FROM gr
  UNION ALL SELECT entity_id, 'share_class', share_class FROM gr
  UNION ALL SELECT entity_id, 'sector_code', sector_code FROM gr
),
r AS (
  SELECT entity_id, 'issuer_name' AS attribute, issuer_name AS value, vendor, source_record_hash FROM att
  UNION ALL SELECT entity_id, 'share_class', share_class, vendor, source_record_hash FROM att
  UNION ALL SELECT entity_id, 'sector_code', sector_code, vendor, source_record_hash FROM att
),
sup AS (
  SELECT g.entity_id, g.attribute, list_sort(list(DISTINCT r.vendor)) AS vendors,
    list_sort(list(DISTINCT r.source_record_hash) FILTER (WHERE r.source_record_hash IS NOT NULL)) AS hashes
  FROM g JOIN r ON g.entity_id = r.entity_id AND g.attribute = r.attribute AND r.value = g.golden_value GROUP BY ALL
),
he AS (SELECT DISTINCT source_record_hash, entity_id FROM att WHERE source_record_hash IS NOT NULL),
tr AS (
  SELECT he.entity_id, c.attribute_name AS attribute,
    list(c.comment_id ORDER BY c.comment_time ASC NULLS LAST, c.comment_id ASC) AS ids
  FROM c JOIN he USING (source_record_hash) WHERE c.attribute_name IN ('issuer_name', 'share_class', 'sector_code')
  GROUP BY ALL
)
SELECT g.entity_id, g.attribute, g.golden_value, COALESCE(sup.vendors, []::VARCHAR[]) AS supporting_vendors,
  COALESCE(sup.hashes, []::VARCHAR[]) AS source_hashes, COALESCE(tr.ids, []::VARCHAR[]) AS comment_ids
FROM g LEFT JOIN sup USING (entity_id, attribute) LEFT JOIN tr USING (entity_id, attribute)
"""

ENTITY_SUMMARY_SQL = f"""
WITH RECURSIVE {_ENTITY_CTES},
l AS (SELECT max(date) AS latest FROM m),
disc AS (
  SELECT date, issuer_name, share_class FROM m GROUP BY ALL
  HAVING count(DISTINCT NULLIF(cusip, '')) > 1 OR count(DISTINCT NULLIF(isin, '')) > 1
      OR count(DISTINCT NULLIF(sedol, '')) > 1
),
hit AS (
  SELECT DISTINCT att.entity_id FROM att, l JOIN disc ON att.date = disc.date
    AND att.issuer_name IS NOT DISTINCT FROM disc.issuer_name AND att.share_class IS NOT DISTINCT FROM disc.share_class
  WHERE att.date BETWEEN l.latest - 29 AND l.latest
),
e AS (SELECT entity_id, count(DISTINCT vendor) AS v FROM att GROUP BY entity_id)
SELECT CAST(count(*) AS BIGINT) AS entities, CAST(count(*) FILTER (WHERE v >= 2) AS BIGINT) AS multi_vendor_entities,
  CAST((SELECT count(*) FROM hit) AS BIGINT) AS conflicted_last_30d,
  CASE WHEN count(*) > 0 THEN (SELECT count(DISTINCT source_record_hash) FROM m) / count(*) END AS records_per_entity
FROM e
"""

DUPLICATE_RATIO_BY_PERIOD_SQL = f"""
WITH RECURSIVE {_ENTITY_CTES},
p AS (SELECT * FROM (VALUES ('pre', DATE '2025-05-01', DATE '2025-08-19'), ('event', DATE '2025-08-20', DATE '2025-09-12'),
  ('post', DATE '2025-09-13', DATE '2025-11-06')) v(period, lo, hi))
SELECT p.period,
  CAST((SELECT count(*) FROM m WHERE m.date BETWEEN p.lo AND p.hi) AS BIGINT) AS rows,
  CAST(count(DISTINCT (att.tc, att.ti, att.ts)) AS BIGINT) AS tuples,
  CAST(count(DISTINCT att.entity_id) AS BIGINT) AS entities,
  CASE WHEN count(DISTINCT att.entity_id) > 0 THEN count(DISTINCT (att.tc, att.ti, att.ts)) / count(DISTINCT att.entity_id) END
    AS tuples_per_entity
FROM p LEFT JOIN att ON att.date BETWEEN p.lo AND p.hi GROUP BY p.period, p.lo, p.hi
"""

FIX_EFFECT_SQL = f"""
WITH RECURSIVE {_ENTITY_CTES},
q AS ({QUALITY_DAILY_SQL}), lin AS (FROM gold_lineage_completeness_timeseries),
p AS (SELECT * FROM (VALUES ('before', DATE '2025-05-01', DATE '2025-09-04'), ('after', DATE '2025-09-05', DATE '2025-11-06'))
  v(period, lo, hi)),
fs AS (SELECT entity_id, min(date) AS d FROM att GROUP BY entity_id)
SELECT p.period, CAST(p.hi - p.lo + 1 AS BIGINT) AS days,
  COALESCE((SELECT sum(identifier_conflict_events) FROM q WHERE q.date BETWEEN p.lo AND p.hi), 0) / (p.hi - p.lo + 1)
    AS avg_daily_conflicts,
  (SELECT avg(CAST(lineage_completeness_pct AS DOUBLE)) FROM lin WHERE lin.date BETWEEN p.lo AND p.hi) AS avg_lineage_pct,
  CAST((SELECT count(*) FROM fs WHERE fs.d BETWEEN p.lo AND p.hi) AS BIGINT) AS new_entities
FROM p
"""
