"""Portfolio positions: the security behind each, and what portfolios hold through funds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from secmdm.functions.cleanse import has_value
from secmdm.operators.entities import HASH


def link_positions(positions: DataFrame, crosswalk: DataFrame, golden: DataFrame) -> DataFrame:
    """Every position with the entity behind it and how it was found.

    The vendor record that the position was booked from decides (``linked_by`` is ``record``). Where it
    has no entity, the entity whose golden ISIN is the position's does (``isin``): of several the one with
    the most deliveries, then the smallest id.
    """
    records = crosswalk.where(F.col("entity_id").isNotNull()).select(HASH, F.col("entity_id").alias("_by_record"))
    owner = F.min(F.struct((-F.col("source_rows")).alias("fewest"), "entity_id"))
    owners = golden.where(F.col("isin").isNotNull()).groupBy("isin").agg(owner.alias("_owner")).hint("rebalance")
    linked = positions.join(records, HASH, "left").join(owners, "isin", "left")
    return linked.select(
        "position_id", "portfolio_id", "date", "sector_code", "sub_product", "isin", "exposure_usd",
        F.coalesce("_by_record", "_owner.entity_id").alias("entity_id"),
        F.when(F.col("_by_record").isNotNull(), "record").when(F.col("_owner").isNotNull(), "isin").alias("linked_by"),
    )


def fund_baskets(constituents: DataFrame) -> DataFrame:
    """``fund, basket_date, isin, share``: what part of a fund each security is, by weight.

    Constituents without a date, an ISIN or a positive finite weight are left out; repeated rows count once.
    """
    usable = constituents.where(
        F.col("date").isNotNull() & F.col("constituent_isin").isNotNull() & (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    ).distinct()
    held = usable.groupBy(F.col("etf_isin").alias("fund"), F.col("date").alias("basket_date"), F.col("constituent_isin").alias("isin")).agg(
        F.sum("weight").alias("weight"))
    basket = Window.partitionBy("fund", "basket_date")  # one fund on one day, a row for each security
    return held.select("fund", "basket_date", "isin", (F.col("weight") / F.sum("weight").over(basket)).alias("share"))


def fund_lookthrough_exposure(positions: DataFrame, constituents: DataFrame) -> DataFrame:
    """Exposure to each security per day, held directly and through funds.

    A position in a fund is divided over the fund's latest basket of that day or earlier; funds without
    one, and undated positions, count as direct. Funds inside funds are not opened. Positions are added
    up per day and ISIN first, so the search for the basket runs over days, not positions.
    """
    baskets = fund_baskets(constituents)
    daily = positions.groupBy("date", "isin").agg(F.coalesce(F.sum("exposure_usd"), F.lit(0.0)).alias("usd"))
    dates = baskets.select(F.col("fund").alias("isin"), F.col("basket_date").alias("date")).distinct()
    timeline = daily.select("date", "isin", "usd", F.lit(None).cast("date").alias("basket")).unionByName(
        dates.select("date", "isin", F.lit(None).cast("double").alias("usd"), F.col("date").alias("basket")))
    so_far = Window.partitionBy("isin").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.when(F.col("date").isNotNull() & F.col("isin").isNotNull(), F.max("basket").over(so_far))
    held = timeline.withColumn("basket_date", latest).where(F.col("usd").isNotNull())
    nothing = F.lit(0.0)
    direct = held.where(F.col("basket_date").isNull()).select("date", "isin", F.col("usd").alias("direct_usd"), nothing.alias("via_funds_usd"), F.lit(0).alias("funds"))
    opened = held.where(F.col("basket_date").isNotNull()).select("date", F.col("isin").alias("fund"), "basket_date", "usd").join(baskets, ["fund", "basket_date"])
    through = opened.select("date", "isin", nothing.alias("direct_usd"), (F.col("usd") * F.col("share")).alias("via_funds_usd"), F.lit(1).alias("funds"))
    return direct.unionByName(through).groupBy("date", "isin").agg(
        F.sum("direct_usd").alias("direct_usd"), F.sum("via_funds_usd").alias("via_funds_usd"), F.sum("funds").cast("bigint").alias("funds"))


def exposure_by_golden_sector(positions: DataFrame, golden: DataFrame, overridden: DataFrame) -> DataFrame:
    """Exposure by the sector that positions report and the one that their security has, overrides applied.

    ``positions`` are linked to their entities; without one, region and golden sector are NULL. Positions are
    added up per day, entity and sector before they meet the golden records.
    """
    sectors = golden.select("entity_id", "region").join(overridden.select("entity_id", F.upper(F.trim("sector_code")).alias("golden_sector")), "entity_id")
    held = positions.groupBy("date", "entity_id", "sector_code").agg(F.count(F.lit(1)).alias("positions"), F.sum("exposure_usd").alias("usd"))
    total = held.join(sectors, "entity_id", "left").groupBy("date", "region", "sector_code", "golden_sector").agg(
        F.sum("positions").alias("positions"), F.coalesce(F.sum("usd"), F.lit(0.0)).alias("exposure_usd"))
    differ = has_value("sector_code") & has_value("golden_sector") & (F.col("sector_code") != F.col("golden_sector"))
    return total.withColumn("misclassified", F.coalesce(differ, F.lit(False)))
