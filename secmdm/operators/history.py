"""Securities over time: golden values by day, ids that survive a reload, and entities left split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secmdm.functions.cleanse import blank_as_null
from secmdm.functions.groups import with_group_figures
from secmdm.operators.entities import GOLDEN_ATTRS, ID_FIELDS, override_comments, record_entities, resolve_entities, vendor_rank
from secmdm.rules import DEFAULT_RULES, Rules

ATTRIBUTE = ("entity_id", "attribute")


def _turns(states: DataFrame) -> DataFrame:
    """The days of ``states`` (``entity_id, attribute, day, value``) whose value differs from the one before, NULL being a value."""
    before = F.lag(F.struct("value")).over(Window.partitionBy(*ATTRIBUTE).orderBy("day"))
    changed = F.col("_before").isNull() | ~F.col("_before.value").eqNullSafe(F.col("value"))
    return states.withColumn("_before", before).where(changed).drop("_before")


def _winners(attached: DataFrame, rules: Rules) -> DataFrame:
    """``entity_id, attribute, day, value``: the golden value of each text attribute from the days on which it changed.

    A value wins by most rows, best vendor, latest delivery and smallest text. With each delivery a value
    can only do better, so the winner of a day is the best standing that any value has reached until then.
    Deliveries are dealt out by entity before their attributes are taken apart: no later step moves the many
    rows that this gives.
    """
    pairs = [F.struct(F.lit(a).alias("attribute"), blank_as_null(F.col(a).cast("string")).alias("value")) for a in GOLDEN_ATTRS]
    shapes = attached.groupBy("entity_id", "date", *GOLDEN_ATTRS).agg(
        F.count(F.lit(1)).alias("n"), F.min(vendor_rank(rules)).alias("rank"), F.max("ingest_time").alias("latest")).repartition("entity_id")
    daily = shapes.select("entity_id", F.col("date").alias("day"), "n", "rank", "latest", F.inline(F.array(*pairs))).where("value is not null")
    daily = daily.groupBy(*ATTRIBUTE, "value", "day").agg(F.sum("n").alias("n"), F.min("rank").alias("rank"), F.max("latest").alias("latest"))
    of_value = Window.partitionBy(*ATTRIBUTE, "value").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    standing = F.struct((-F.sum("n").over(of_value)).alias("fewest"), F.min("rank").over(of_value).alias("rank"),
                        (-F.unix_micros(F.max("latest").over(of_value))).alias("age"), "value")
    best = daily.select(*ATTRIBUTE, "day", standing.alias("standing")).groupBy(*ATTRIBUTE, "day").agg(F.min("standing").alias("standing"))
    so_far = Window.partitionBy(*ATTRIBUTE).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _turns(best.select(*ATTRIBUTE, "day", F.min("standing").over(so_far)["value"].alias("value")))


def _majorities(attached: DataFrame) -> DataFrame:
    """The same for the flags: true if at least as many rows say so as say false, NULL without either."""
    flags = ("is_adr", "is_etf")
    counts = [c for f in flags for c in (F.count_if(F.col(f)).alias(f"{f}_yes"), F.count_if(~F.col(f)).alias(f"{f}_no"))]
    daily = attached.groupBy("entity_id", F.col("date").alias("day")).agg(*counts)
    so_far = Window.partitionBy("entity_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def value(flag: str) -> Column:
        yes, no = (F.sum(f"{flag}_{side}").over(so_far) for side in ("yes", "no"))
        return F.when(yes + no > 0, (yes >= no).cast("string"))

    told = daily.select("entity_id", "day", *[value(f).alias(f) for f in flags])
    return _turns(told.select("entity_id", "day", F.inline(F.array(*[F.struct(F.lit(f).alias("attribute"), F.col(f).alias("value")) for f in flags]))))


def golden_record_history(attached: DataFrame, comments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Which value each golden attribute had from when to when, and whether deliveries or a steward set it.

    A day's value is the golden value of all deliveries up to that day, replaced by the latest approved
    steward comment up to that day. Undated deliveries and comments are left out. ``valid_to`` is NULL
    for the value in force at the end.
    """
    dated = attached.where(F.col("date").isNotNull())
    first = dated.groupBy("entity_id").agg(F.min("date").alias("first_day"))
    names = F.array(*[F.lit(a) for a in (*GOLDEN_ATTRS, "is_adr", "is_etf")])
    starts = first.select("entity_id", F.explode(names).alias("attribute"), F.col("first_day").alias("day"))
    said = _winners(dated, rules).unionByName(_majorities(dated)).select(*ATTRIBUTE, "day", F.struct("value").alias("delivered"))

    linked = override_comments(comments).join(record_entities(attached), "source_record_hash").join(first, "entity_id")
    order = F.struct("comment_time", "comment_id")
    text = F.when(F.col("attribute_name") == "is_adr", F.lower("new_value")).otherwise(F.col("new_value"))
    decided = linked.groupBy("entity_id", F.col("attribute_name").alias("attribute"), F.greatest("first_day", F.to_date("comment_time")).alias("day")).agg(
        F.max_by(F.struct(text.alias("value")), order).alias("decided"))

    events = starts.unionByName(said, allowMissingColumns=True).unionByName(decided, allowMissingColumns=True)
    days = events.groupBy(*ATTRIBUTE, "day").agg(F.first("delivered", True).alias("delivered"), F.first("decided", True).alias("decided"))
    in_order = Window.partitionBy(*ATTRIBUTE).orderBy("day")
    delivered, decision = F.last("delivered", True).over(in_order), F.last("decided", True).over(in_order)
    states = days.select(*ATTRIBUTE, "day", delivered.alias("delivered"), decision.alias("decided")).select(
        *ATTRIBUTE, "day", F.when(F.col("decided").isNotNull(), F.col("decided.value")).otherwise(F.col("delivered.value")).alias("value"),
        F.when(F.col("decided").isNotNull(), "override").otherwise("deliveries").alias("set_by"))
    return _turns(states).select(*ATTRIBUTE, "value", F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(in_order), 1).alias("valid_to"), "set_by")


def carry_entity_ids(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Which id of an earlier load each entity of a later one carries on, and which ids were merged into it.

    Both are results of ``resolve_entities``; the later load holds all rows of the earlier one, so each
    earlier entity lies within one later entity. Of several the one with the most rows gives its id, then the
    smallest. An entity without an earlier one keeps its own id.
    """
    tuple_key = F.struct(*ID_FIELDS)
    old = earlier.select(tuple_key.alias("_tuple"), F.col("entity_id").alias("old_id"), "rows")
    within = later.select(tuple_key.alias("_tuple"), "entity_id").join(old, "_tuple").groupBy("old_id").agg(
        F.first("entity_id").alias("entity_id"), F.sum("rows").alias("rows"))
    heirs = within.groupBy("entity_id").agg(
        F.min(F.struct((-F.col("rows")).alias("fewest"), "old_id"))["old_id"].alias("master_id"), F.sort_array(F.collect_list("old_id")).alias("old_ids"))
    count = F.size("old_ids")
    return later.select("entity_id").distinct().join(heirs, "entity_id", "left").select(
        "entity_id", F.coalesce("master_id", "entity_id").alias("master_id"),
        F.coalesce(F.array_remove("old_ids", F.col("master_id")), F.array().cast("array<string>")).alias("merged_ids"),
        F.when(F.col("old_ids").isNull(), "new").when(count > 1, "merged").otherwise("kept").alias("status"))


def entities_before(master: DataFrame, cutoff: str, min_shared: int = 2) -> DataFrame:
    """The entities as they were resolved from the deliveries before ``cutoff``."""
    return resolve_entities(master.where(F.col("ingest_time") < F.lit(cutoff).cast("timestamp")), min_shared)


def suggest_entity_merges(entities: DataFrame, golden: DataFrame) -> DataFrame:
    """Entities that share an identifier with a larger one, and the largest that each could be merged into.

    The larger of two entities has more deliveries, or as many and the smaller id. Each identifier value
    points to its largest entity, so no pairs of entities are formed: the largest that an entity is related
    to is the largest in every identifier that the two have in common.
    """
    sizes = golden.select("entity_id", "source_rows", "issuer_name")
    held = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("identifier")) for f in ID_FIELDS])
    values = entities.select("entity_id", F.inline(held)).where("identifier is not null").distinct().join(sizes.drop("issuer_name"), "entity_id")
    size = F.struct((-F.col("source_rows")).alias("fewest"), "entity_id")
    related = with_group_figures(values, ["field", "identifier"], F.min(size).alias("largest")).where("largest.entity_id != entity_id")
    partners = related.groupBy("entity_id", "largest").agg(F.sort_array(F.collect_set("field")).alias("shared_fields"))
    best = partners.groupBy("entity_id").agg(F.min(F.struct("largest", "shared_fields")).alias("best"))
    chosen = best.select("entity_id", F.col("best.largest.entity_id").alias("merge_into"), "best.shared_fields")
    into = sizes.select(F.col("entity_id").alias("merge_into"), F.col("source_rows").alias("merge_into_rows"), F.col("issuer_name").alias("_into_issuer"))
    same = F.lower(F.trim("issuer_name")) == F.lower(F.trim("_into_issuer"))
    return chosen.join(sizes, "entity_id").join(into, "merge_into").select(
        "entity_id", "merge_into", "shared_fields", "source_rows", "merge_into_rows", same.alias("same_issuer"))
