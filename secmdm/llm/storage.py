"""Intermediate tables and binary files in the shared folder that the cluster names for checkpoints."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from secmdm.session import scratch_path

#: Rows of an Arrow batch; texts can be long, so batches hold fewer rows than Spark's default.
BATCH_ROWS = 1_000

#: The column that tells the rows of a numbered table apart, and the bits of it that count the rows of one file.
ROW_KEY = "_row_key"
FILE_ROWS_BITS = 40


def prepare_text_session(spark: SparkSession) -> None:
    """Keeps the batches that Python workers receive small enough for long texts."""
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder, and read back.

    What follows reads the files, so a lost executor costs no recomputation of the steps before.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path on it of a folder given as a URI or an absolute path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def read_numbers(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A flat binary file as an array: memory-mapped if it is on a mounted disk, else read whole."""
    if store.get_file_info(path).size == 0:
        return np.empty(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype=dtype)


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """The rows of sorted batches by their first ``keys`` columns: (key, rows without the key)."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for key, members in groupby(rows, key=itemgetter(slice(keys))):
        yield key, [row[keys:] for row in members]


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a long ``ROW_KEY`` that tells its rows apart, whatever their doc_id.

    ``docs`` is a table as read from Parquet. The key is made of the number of a row's file and its place
    in the file, so it is the same at every reading and the texts need not be written again.
    """
    path = F.col("_metadata.file_path")
    paths = docs.select(path.alias("_file")).distinct()
    files = stored(paths.select("_file", F.row_number().over(Window.orderBy("_file")).cast("long").alias("_number")), "files")
    placed = docs.select("*", path.alias("_file"), F.col("_metadata.row_index").alias("_at")).join(F.broadcast(files), "_file")
    return placed.select(*docs.columns, (F.shiftleft("_number", FILE_ROWS_BITS) + F.col("_at")).alias(ROW_KEY))


def keep_decided(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs``, without their ``ROW_KEY``, that ``decisions`` (``ROW_KEY``, ``kept``) lets stay.

    Rows without a decision stay.
    """
    dropped = stored(decisions.where("not kept").select(ROW_KEY), "decisions")
    return docs.join(dropped, ROW_KEY, "left_anti").drop(ROW_KEY)
