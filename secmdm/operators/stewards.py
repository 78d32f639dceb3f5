"""Steward work: what each override touched, what to settle next, and how fast comments follow deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from secmdm.functions.groups import with_group_figures
from secmdm.operators.entities import HASH, LINEAGE_ATTRS, OVERRIDE_ATTRS, override_comments, record_entities
from secmdm.operators.sampling import global_positions
from secmdm.session import checkpoint_root


def override_reporting_effect(golden: DataFrame, attached: DataFrame, comments: DataFrame, positions: DataFrame) -> DataFrame:
    """Every override in force, whether it changed the golden value, and the exposure reported since.

    ``positions`` are linked to their entities. Counts and sums from a date on are running sums over an
    entity's days from the last backwards; a portfolio counts on the last day on which it holds the entity.
    """
    said = F.struct("new_value", "comment_id", "user_id", "reason_code", "comment_time")
    latest = override_comments(comments).join(record_entities(attached), HASH).groupBy("entity_id", F.col("attribute_name").alias("attribute")).agg(
        F.max_by(said, F.struct("comment_time", "comment_id")).alias("said"))
    values = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("golden_value")) for a in OVERRIDE_ATTRS])
    new_value = F.when(F.col("attribute") == "is_adr", F.lower("said.new_value")).otherwise(F.col("said.new_value"))
    overrides = latest.join(golden.select("entity_id", F.inline(values)), ["entity_id", "attribute"]).select(
        "entity_id", "attribute", "golden_value", new_value.alias("new_value"), "said.comment_id", "said.user_id", "said.reason_code", "said.comment_time")

    held = positions.where(F.col("entity_id").isNotNull() & F.col("date").isNotNull())
    by_portfolio = held.groupBy("entity_id", "portfolio_id", "date").agg(F.count(F.lit(1)).alias("positions"), F.sum("exposure_usd").alias("usd"))
    last_day = F.max("date").over(Window.partitionBy("entity_id", "portfolio_id"))  # a row for each day
    daily = by_portfolio.withColumn("_last", last_day).groupBy("entity_id", "date").agg(
        F.sum("positions").alias("positions"), F.sum("usd").alias("usd"), F.count_if((F.col("date") == F.col("_last")) & F.col("portfolio_id").isNotNull()).alias("portfolios"))
    asked = overrides.select("entity_id", "attribute", F.to_date("comment_time").alias("date"))
    since = Window.partitionBy("entity_id").orderBy(F.desc("date")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {c: F.coalesce(F.sum(c).over(since), F.lit(0)) for c in ("positions", "portfolios", "usd")}
    touched = daily.unionByName(asked, allowMissingColumns=True).select("entity_id", "attribute", *[v.alias(c) for c, v in sums.items()]).where("attribute is not null")
    same = F.lower(F.trim("golden_value")).eqNullSafe(F.lower(F.trim("new_value")))
    return overrides.join(touched, ["entity_id", "attribute"]).select(
        "entity_id", "attribute", "golden_value", "new_value", (~same).alias("changed"), "comment_id", "user_id", "reason_code", "comment_time",
        F.col("positions").cast("bigint"), F.col("portfolios").cast("bigint"), F.col("usd").cast("double").alias("exposure_usd"))


def steward_review_queue(states: DataFrame, crosswalk: DataFrame, comments: DataFrame, positions: DataFrame, days: int = 30) -> DataFrame:
    """Attributes on which the latest states of a security's vendor records disagree and no comment is approved.

    ``priority`` ranks the securities by their exposure in the ``days`` up to the latest position date:
    1 plus the number with more. The rank comes from positions in a distributed sort, not from one task.
    """
    records = crosswalk.where(F.col("entity_id").isNotNull()).select(HASH, "entity_id")
    shown = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in LINEAGE_ATTRS])
    values = states.join(records, HASH).select("entity_id", F.inline(shown)).where("value != ''")
    disputed = values.groupBy("entity_id", "attribute").agg(F.sort_array(F.collect_set("value")).alias("candidate_values")).where(F.size("candidate_values") > 1)
    said = comments.join(records, HASH).groupBy("entity_id", F.col("attribute_name").alias("attribute")).agg(
        F.count_if("is_approved").alias("approved"), F.count_if(F.col("approval_status") == "proposed").alias("pending"))
    checkpoint_root(states.sparkSession)
    # Read twice, for the ranks and for the result: stored, so that the latest states are found once.
    open_rows = disputed.join(said, ["entity_id", "attribute"], "left").where("coalesce(approved, 0) = 0").checkpoint()

    latest = positions.agg(F.max("date").alias("latest"))
    recent = positions.join(F.broadcast(latest), F.col("date") > F.date_sub("latest", days))  # one row
    exposure = recent.groupBy("entity_id").agg(F.sum("exposure_usd").alias("usd"))
    queued = open_rows.select("entity_id").distinct().join(exposure, "entity_id", "left").withColumn("usd", F.coalesce("usd", F.lit(0.0)))
    ordered = global_positions(queued.withColumn("cents", F.round("usd", 2)), [-F.col("cents"), F.col("entity_id")])
    ranked = with_group_figures(ordered, ["cents"], (F.min("position") + 1).alias("priority"))
    sizes = records.groupBy("entity_id").agg(F.count(F.lit(1)).alias("records"))
    return open_rows.join(ranked, "entity_id").join(sizes, "entity_id").select(
        "entity_id", "attribute", "candidate_values", "records", F.coalesce("pending", F.lit(0)).alias("pending"), F.col("usd").alias("exposure_usd"), "priority")


def steward_throughput(comments: DataFrame, master: DataFrame) -> DataFrame:
    """Comments per steward and week by status, with the hours since the latest delivery of the record before each.

    Deliveries are reduced to distinct times of a record first, so repeats change nothing.
    """
    deliveries = master.where(F.col(HASH).isNotNull() & F.col("ingest_time").isNotNull()).select(HASH, F.col("ingest_time").alias("at")).distinct()
    asked = comments.where(F.col(HASH).isNotNull() & F.col("comment_time").isNotNull()).select(HASH, F.col("comment_time").alias("at"), "comment_id")
    before = Window.partitionBy(HASH).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = deliveries.withColumn("delivered", F.col("at")).unionByName(asked, allowMissingColumns=True)
    found = timeline.withColumn("delivered", F.max("delivered").over(before)).where("comment_id is not null")
    hours = (F.unix_micros("at") - F.unix_micros("delivered")) / F.lit(3_600_000_000)
    waits = found.select("comment_id", hours.alias("hours"))

    def having(status: str) -> F.Column:
        return F.count_if(F.col("approval_status") == status).alias(status)

    return comments.join(waits, "comment_id", "left").groupBy("user_id", "week_start").agg(
        F.count(F.lit(1)).alias("comments"), having("proposed"), having("approved"), having("rejected"), F.count("hours").alias("waits"),
        F.avg("hours").alias("mean_hours"), F.median("hours").alias("median_hours"))


def steward_disputes(comments: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Attributes of a security for which stewards gave more than one new value, and which is in force.

    Values are compared without case and outer spaces; comments without one are left out. The latest approved
    comment is in force. A reversal is an approved comment with another value than the approved one before it:
    they are counted within days first, then between days, so one security's comments are not one task's.
    """
    topic, order = ["entity_id", "attribute"], F.struct("comment_time", "comment_id")
    records = crosswalk.where(F.col("entity_id").isNotNull()).select(HASH, "entity_id")
    said = comments.where(F.trim("new_value") != "").join(records, HASH).select(
        "entity_id", F.col("attribute_name").alias("attribute"), F.lower(F.trim("new_value")).alias("value"), "new_value", "comment_id", "comment_time", "user_id",
        (F.col("approval_status") == "proposed").alias("proposed"), (F.col("is_approved") & F.col("comment_time").isNotNull()).alias("settled"))

    by_value = said.groupBy(*topic, "value").agg(
        F.count(F.lit(1)).alias("comments"), F.count_if("proposed").alias("proposed"),
        F.max(F.when(F.col("settled"), F.struct("comment_time", "comment_id", "new_value"))).alias("latest"))
    last = F.max(F.when(F.col("latest").isNotNull(), F.struct("latest", "proposed"))).alias("last")
    disputed = by_value.groupBy(*topic).agg(
        F.sort_array(F.collect_list("value")).alias("new_values"), F.sum("comments").alias("comments"), F.sum("proposed").alias("proposed"), last).where(F.size("new_values") > 1)
    stewards = said.groupBy(*topic).agg(F.count_distinct("user_id").alias("stewards"))

    trail = said.where("settled").withColumn("day", F.to_date("comment_time"))
    in_day = Window.partitionBy(*topic, "day").orderBy("comment_time", "comment_id")
    days = trail.withColumn("turned", F.col("value") != F.lag("value").over(in_day)).groupBy(*topic, "day").agg(
        F.count_if("turned").alias("turns"), F.min_by("value", order).alias("opens"), F.max_by("value", order).alias("closes"))
    overnight = F.col("opens") != F.lag("closes").over(Window.partitionBy(*topic).orderBy("day"))
    reversals = days.withColumn("overnight", overnight).groupBy(*topic).agg((F.sum("turns") + F.count_if("overnight")).alias("reversals"))
    return disputed.join(stewards, topic).join(reversals, topic, "left").select(
        *topic, "new_values", "comments", "stewards", F.coalesce("reversals", F.lit(0)).alias("reversals"), F.col("last.latest.new_value").alias("in_force"),
        F.col("last.latest.comment_id").alias("comment_id"), (F.col("proposed") - F.coalesce("last.proposed", F.lit(0))).alias("pending"))
