"""Helpers for tests over the table sets.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
from decimal import Decimal
from functools import cache

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secmdm.operators import exposure, lineage
from secmdm.plans.feeds import Feeds

RAW = ("raw_security_master_ingest", "raw_etf_constituents", "raw_steward_commentary",
       "raw_holdings_report", "raw_vendor_change_log")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@cache
def _tables(spark: SparkSession, folder: str) -> dict:
    """The silver tables, and the gold ones that reference SQL starts from, as Arrow tables."""
    f = Feeds(spark, folder)
    frames: dict[str, DataFrame] = {
        "silver_security_master_ingest": f.master, "silver_etf_constituents": f.constituents,
        "silver_vendor_change_log": f.changes, "silver_steward_commentary": f.comments, "silver_holdings_report": f.holdings,
        "gold_exposure_impact": f.impact, "gold_exposure_impact_cumulative": exposure.exposure_cumulative(f.impact),
        "gold_lineage_completeness_timeseries": lineage.lineage_completeness(f.master, f.comments),
        "exposure_impact_by_sector": exposure.exposure_impact_by_sector(f.holdings),
    }
    return {name: df.select(*[F.col(c).cast("timestamp_ntz").alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]).toArrow()
            for name, df in frames.items()}


def duck(spark: SparkSession, folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    for name, table in _tables(spark, folder).items():
        con.register(name, table)
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 4)) for x in row)


def same_rows(left: list, right: list, rel: float = 1e-9) -> None:
    """Asserts two bags of rows are equal, floats to a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} rows"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list:
    return [tuple(r) for r in con.execute(sql).fetchall()]
