"""Session settings the pipeline relies on, and the shared folder for checkpoints and scratch tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def pin_utc(spark: SparkSession) -> None:
    """All raw times are UTC; dates and weeks are derived in the session zone, so pin it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def prepare(spark: SparkSession) -> None:
    """Runtime settings every job needs: UTC, adaptive execution with skew-join splitting."""
    pin_utc(spark)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A local session that names none gets a folder under its warehouse directory.  On a cluster
    that folder may be on one machine only, so there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not named and not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not named:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        named = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def partition_overwrite(spark: SparkSession) -> Iterator[None]:
    """Within it, an overwrite replaces only the partitions it writes to; the setting is put back after."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)
