"""Figures of a group on each of its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_group_figures(rows: DataFrame, keys: Sequence[str], *figures: Column) -> DataFrame:
    """``rows`` with aggregates over all rows that share their ``keys``; NULLs count as equal.

    The aggregates come from a grouped count or sum that is joined back, not from a window, so rows are
    combined before they are shuffled. They are dealt out anew before the join: only then can adaptive
    execution split the rows of one hot group over several tasks. Plans that do not read the aggregates
    drop the join.
    """
    keyed = rows.withColumn("_group", F.struct(*keys))
    totals = keyed.groupBy("_group").agg(*figures).hint("rebalance")
    return keyed.join(totals, "_group", "left").drop("_group")
