"""Vector columns as matrices."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def common_shape(table: DataFrame, vector: str) -> tuple[int, int]:
    """How many vectors of the column have the most common length, and that length, the larger of several.

    Both are 0 if there is no vector.
    """
    lengths = table.where(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("length")).agg(F.count("*").alias("vectors"))
    found = lengths.orderBy(F.desc("vectors"), F.desc("length")).first()
    return (found["vectors"], found["length"]) if found else (0, 0)


def dense_rows(column: pa.ListArray, length: int, limit: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
    """The places of the usable vectors in ``column``, and their values as a matrix of doubles.

    Usable are vectors of ``length`` entries, none of them null, not finite or as large as ``limit``.
    """
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), length), False)
    places = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
    values = column.take(pa.array(places)).flatten().cast(pa.float64())
    matrix = pc.fill_null(values, np.nan).to_numpy(zero_copy_only=False).reshape(len(places), length)
    usable = (np.abs(matrix) < limit).all(axis=1)
    return places[usable], matrix[usable]


@contextmanager
def batch_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within it, Python workers receive at most so many rows at once; for rows that hold whole blocks."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)
