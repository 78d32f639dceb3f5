"""Silver and gold tables against independently written reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from table_checks import data_dir, duck, duck_rows, same_rows, spark_rows
from secmdm.operators import lineage, quality
from secmdm.plans.feeds import Feeds

FOLDERS = ["sf0.001", "odd"]


def test_quality_daily_at_larger_scale(spark):
    base = data_dir("sf0.01")
    same_rows(spark_rows(Feeds(spark, base).daily), duck_rows(duck(spark, base), quality.QUALITY_DAILY_SQL))
