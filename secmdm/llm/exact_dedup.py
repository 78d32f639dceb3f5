"""Exact duplicates by naming blocks, without comparing hashes.

Texts are cut into blocks of a fixed number of bytes. Sorting the blocks gives each distinct block
an integer name; sorting adjacent pairs of names gives each distinct pair a name, and so on, until
one name is left of each text. A name stands for exactly one string of bytes, so two texts have
the same last name and the same number of blocks if and only if they are identical.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from secmdm.functions.groups import with_group_figures
from secmdm.llm.storage import prepare_text_session, stored

BLOCK_BYTES = 4096


def name_values(rows: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Replaces the binary column ``value`` of ``rows`` by ``name``: equal values, equal integers.

    The rows are sorted over all partitions by value (its digest first), then by the columns ``by``, so that many
    copies of one value spread over several tasks. Each task numbers the distinct values it meets;
    where a partition goes on with the value that the one before ended with, the number is carried
    over. The values themselves are not kept.
    """
    others = [c for c in rows.columns if c != value]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, run, last = TaskContext.get().partitionId(), -1, None
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(0)
            new = [last is None or not values[0].equals(last), *pc.not_equal(values[1:], values[:-1]).to_pylist()]
            runs = pa.array(np.cumsum(new) + run)
            edge = [None] * len(new)  # the first value of the partition and the latest of each batch
            if last is None:
                edge[0] = values[0].as_py()
            edge[-1] = values[-1].as_py()
            run, last = runs[-1].as_py(), values[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array([part] * len(new), pa.int64()), runs,
                                              pa.array(edge, pa.binary())], names=[*others, "_part", "_run", "_edge"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in others) + ", _part long, _run long, _edge binary"
    # The digest comes first in the order only so that the sampled range bounds, which go to the driver, are short.
    ordered = rows.select(value, *others, F.unhex(F.md5(value)).alias("_order")).repartitionByRange("_order", *by).sortWithinPartitions("_order", value, *by)
    numbered = stored(ordered.drop("_order").mapInArrow(number, schema), "block-names")

    # One row per partition: how many values it starts, and whether its first one began before it.
    edges = numbered.where(F.col("_edge").isNotNull()).groupBy("_part").agg(
        F.min_by("_edge", "_run").alias("head"), F.max_by("_edge", "_run").alias("tail"), F.max("_run").alias("runs"))
    in_order = Window.orderBy("_part")
    carried = F.coalesce(F.col("head") == F.lag("tail").over(in_order), F.lit(False)).cast("long")
    starts = edges.withColumn("carried", carried).withColumn("starts", F.col("runs") + 1 - F.col("carried"))
    base = starts.select("_part", (F.sum("starts").over(in_order) - F.col("starts") - F.col("carried")).alias("_base"))
    return numbered.join(F.broadcast(base), "_part").select(*others, (F.col("_run") + F.col("_base")).alias("name"))


def name_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES, row_key: str | None = None) -> DataFrame:
    """``row, doc_id, blocks, name, text_sha256`` of every row: equal (blocks, name), equal texts.

    Null texts count as empty. ``row`` tells repeated rows apart; it is the column ``row_key`` if that is given.
    """
    prepare_text_session(docs.sparkSession)
    text = F.coalesce("text", F.lit("")).cast("binary")
    blocks = F.greatest(F.ceil(F.octet_length("text") / F.lit(block_bytes)), F.lit(1)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.substring(F.col("text"), i * block_bytes + 1, F.lit(block_bytes)))
    row = F.col(row_key) if row_key else F.monotonically_increasing_id()
    rows = (docs.select(row.alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
            .select("row", "doc_id", "text", blocks.alias("blocks"), F.sha2("text", 256).alias("digest"))
            .select("row", "doc_id", "blocks", "digest", F.posexplode(cut).alias("at", "block"))
            .withColumn("digest", F.when(F.col("at") == 0, F.col("digest"))))
    named = stored(name_values(rows, "block", ["row", "at"]), "block-names")

    whole = named.where("blocks = 1").select("row", "doc_id", "blocks", "name", F.col("digest").alias("text_sha256"))
    parts = named.where("blocks > 1")
    longest = parts.agg(F.max("blocks")).first()[0]
    if longest is None:
        return whole
    heads = parts.where("at = 0").select("row", "doc_id", "blocks", F.col("digest").alias("text_sha256"))
    parts = parts.select("row", "at", "name")
    done = []
    left = longest
    while left > 1:
        left = (left + 1) // 2
        pairs = parts.groupBy("row", F.floor(F.col("at") / 2).cast("int").alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("a"), F.max(F.when(F.col("at") % 2 == 1, F.col("name"))).alias("b"))
        pairs = stored(pairs, "name-pairs")
        odd = pairs.where("b is null").select("row", "at", F.col("a").alias("name"))
        even = pairs.where("b is not null").select("row", "at", F.concat_ws(",", "a", "b").cast("binary").alias("pair"))
        parts = name_values(even, "pair", ["row", "at"]).unionByName(odd)
    return whole.unionByName(heads.join(parts.select("row", "name"), "row").select(whole.columns))


def find_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES, row_key: str | None = None) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every row of ``docs``.

    Texts are equal when their bytes are; null counts as empty. Of equal texts the row with the
    largest doc_id stays, a null doc_id last, and of repeated rows one. ``keep_id`` is the doc_id
    of the row that stays. ``row_key`` names a column of unique longs, which the result then has too.
    Other columns of ``docs`` are ignored.
    """
    names = stored(name_texts(docs, block_bytes, row_key), "text-names")
    stays = F.max(F.struct("doc_id", "row")).alias("stays")
    return with_group_figures(names, ["blocks", "name"], stays, F.count("*").alias("group_size")).select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256",
        *([F.col("row").alias(row_key)] if row_key else []))
