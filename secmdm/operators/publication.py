"""Golden values handed on: repaired deliveries, replaced tickers, and what a new edition of the master changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secmdm.functions.cleanse import blank_as_null, has_value
from secmdm.functions.groups import with_group_figures
from secmdm.operators.entities import HASH
from secmdm.operators.quality import ID_FIELDS

EDITION_COLUMNS = ("cusip", "isin", "sedol", "issuer_name", "share_class", "sector_code", "region", "is_adr", "is_etf")


def _names_where(differs: dict[str, F.Column]) -> F.Column:
    return F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in sorted(differs.items())]))


def repair_identifiers(master: DataFrame, entities: DataFrame, golden: DataFrame) -> DataFrame:
    """Every delivery with the identifiers of its security's golden record, and which of them that changed.

    Empty identifiers count as NULL. Deliveries without any identifier have no security and keep NULLs.
    The golden identifiers are tied to identifier tuples first, so deliveries are joined once, by their tuple.
    """
    identifiers = golden.select("entity_id", F.struct(*ID_FIELDS).alias("_golden"))
    corrected = entities.select(F.struct(*ID_FIELDS).alias("_tuple"), "entity_id").join(identifiers, "entity_id").hint("rebalance")
    delivered = F.struct(*[blank_as_null(f).alias(f) for f in ID_FIELDS])
    rows = master.select("ingest_id", HASH, "vendor", "date", delivered.alias("_tuple")).join(corrected, "_tuple", "left")
    differs = {f: ~F.col(f"_golden.{f}").eqNullSafe(F.col(f"_tuple.{f}")) for f in ID_FIELDS}
    return rows.select("ingest_id", HASH, "vendor", "date", "entity_id", *[F.col(f"_golden.{f}").alias(f) for f in ID_FIELDS], _names_where(differs).alias("repaired"))


def ticker_migration_map(attached: DataFrame, change_time: str) -> DataFrame:
    """For each ticker that a security had before ``change_time``, the one that its latest delivery since then gives.

    ``attached`` holds deliveries with ``entity_id``, ``ingest_id``, ``ingest_time`` and ``bloomberg_ticker``.
    ``entities`` above 1 says that the old ticker alone does not identify a security.
    """
    change = F.lit(change_time).cast("timestamp")
    since = F.when(F.col("ingest_time") >= change, F.struct("ingest_time", "ingest_id"))
    used = attached.where(F.col("ingest_time").isNotNull() & has_value("bloomberg_ticker")).groupBy("entity_id", F.col("bloomberg_ticker").alias("ticker")).agg(
        F.min("ingest_time").alias("first"), F.max("ingest_time").alias("last_delivered"), F.max(since).alias("since"))
    newest = used.where("since is not null").groupBy("entity_id").agg(F.max_by("ticker", "since").alias("new_ticker"))
    old = with_group_figures(used.where(F.col("first") < change), ["ticker"], F.count(F.lit(1)).alias("entities"))
    status = F.when(F.col("new_ticker").isNull(), "open").when(F.col("new_ticker") == F.col("ticker"), "same").otherwise("changed")
    return old.join(newest, "entity_id", "left").select(
        "entity_id", F.col("ticker").alias("old_ticker"), "new_ticker", status.alias("status"), "last_delivered", "entities")


def golden_edition(golden: DataFrame, overridden: DataFrame) -> DataFrame:
    """``entity_id`` and the values to publish: the golden record with the stewards' overrides in it."""
    decided = [c for c in EDITION_COLUMNS if c in overridden.columns]
    return golden.drop(*decided).join(overridden.select("entity_id", *decided), "entity_id").select("entity_id", *EDITION_COLUMNS)


def edition_changes(earlier: DataFrame, later: DataFrame, carried: DataFrame) -> DataFrame:
    """What turns an earlier edition into a later one: securities added, changed, or merged into another.

    Both editions have a unique ``master_id`` and the published columns; ``carried`` has ``master_id`` and
    the ``merged_ids`` that it took over. Securities that stay as they were are left out.
    """
    values = F.struct(*EDITION_COLUMNS)
    heirs = carried.select(F.col("master_id").alias("merged_into"), F.explode("merged_ids").alias("master_id"))
    both = earlier.select("master_id", values.alias("_old")).join(later.select("master_id", values.alias("_new")), "master_id", "full")
    differs = {c: ~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")) for c in EDITION_COLUMNS}
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "merged").otherwise("changed")
    changed = F.when(F.col("_old").isNotNull() & F.col("_new").isNotNull(), _names_where(differs)).otherwise(F.array().cast("array<string>"))
    told = both.select("master_id", change.alias("change"), changed.alias("changed_columns"), "_new").where("change != 'changed' or size(changed_columns) > 0")
    return told.join(heirs, "master_id", "left").select("master_id", "change", "changed_columns", "merged_into", *[F.col(f"_new.{c}").alias(c) for c in EDITION_COLUMNS])
