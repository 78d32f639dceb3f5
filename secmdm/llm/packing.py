"""Packing tokenised documents into training sequences of a fixed number of tokens.

A sequence is a bin with three capacities: tokens, documents, and attention cost (the sum of the
squared piece lengths, what attention within documents costs). Pieces go in from the longest to
the shortest, each into the open sequence that it fits best under every capacity.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secmdm.llm.storage import prepare_text_session, stored
from secmdm.llm.token_ids import encoder_for

#: Pieces that one task packs together: enough that sequences fill up, few enough for one task.
GROUP_PIECES = 20_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold, and how much each residual counts when sequences are compared.

    ``documents`` and ``attention`` default to values that the token capacity implies, so that
    they bind only when they are lowered. ``rule`` is ``"norm"`` (the smallest weighted residual
    left after the piece is in) or ``"dot"`` (the largest weighted dot product of piece and residual).
    """

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)
    rule: str = "norm"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], float)


def pack(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset of each piece, for pieces no longer than the capacity.

    A piece that exceeds another capacity by itself gets a sequence of its own. Ties go to the
    sequence opened first.
    """
    limits = capacity.limits()
    weights = np.array(capacity.weights)
    left = np.empty((len(lengths), 3))  # each open sequence's residual, as shares of the capacities
    used = np.zeros(len(lengths), np.int64)
    place, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    live = np.empty(0, np.int64)  # sequences that may still take a piece
    shortest = lengths.min() / limits[0] if len(lengths) else 0.0
    full = np.flatnonzero(lengths == capacity.tokens)  # nothing fits beside them
    opened = len(full)
    place[full], offset[full] = np.arange(opened), 0
    order = np.argsort(-lengths, kind="stable")
    for i in order[lengths[order] < capacity.tokens]:
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2]) / limits
        room = left[live]
        fits = (room >= need - 1e-12).all(axis=1)
        if fits.any():
            if capacity.rule == "dot":
                cost = -(room * need) @ weights
            else:
                cost = ((room - need) ** 2) @ weights
            k = np.where(fits, cost, np.inf).argmin()
            at = live[k]
        else:
            at, k = opened, len(live)
            left[at] = 1.0
            live = np.append(live, at)
            opened += 1
        place[i], offset[i] = at, used[at]
        used[at] += lengths[i]
        left[at] -= need
        if left[at, 0] < shortest - 1e-12 or left[at, 1] <= 1e-12:
            live = np.delete(live, k)
    return place, offset


def cut_into_pieces(spark: SparkSession, docs: DataFrame, vocabulary_path: str, tokens: int = 4096,
                    end_id: int | None = None, keep_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document's pieces of at most ``tokens`` ids.

    Only documents with more ids are cut. ``start`` is the number of the document's ids before the
    piece, and the checksum is over its ids as little-endian unsigned 32-bit integers. ``keep_ids``
    adds those bytes as ``ids``. ``end_id`` closes each document. Null texts count as empty; a
    document without any id gives one piece of length 0.
    """
    prepare_text_session(spark)
    with open(vocabulary_path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        for batch in batches:
            if not batch.num_rows:
                continue
            end = b"" if end_id is None else np.array([end_id], encoder.dtype).tobytes()
            coded = [encoder.encode(text) + end for text in batch.column(1).to_pylist()]
            ids = memoryview(np.frombuffer(b"".join(coded), encoder.dtype).astype("<u4")).cast("B")  # 4 bytes for each id
            rows, at, width = [], 0, np.dtype(encoder.dtype).itemsize
            for doc_id, size in zip(batch.column(0).to_pylist(), map(len, coded)):
                many = size // width
                for piece, start in enumerate(range(0, max(many, 1), tokens)):
                    part = ids[4 * (at + start):4 * (at + min(start + tokens, many))]
                    row = (doc_id, piece, start, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, bytes(part)) if keep_ids else row)
                at += many
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * keep_ids
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity(), group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece`` and ``length``.

    Pieces are dealt at random into groups of about ``group_pieces``, each packed by one task, so
    no task grows with the corpus; a group leaves at most a few sequences unfilled. ``pieces`` is
    read twice and should be a stored table. Numbers of sequences are unique, not consecutive.
    """
    groups = max(1, round(pieces.count() / group_pieces))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], kind="stable")
        number, offset = pack(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=rows.pop("_group").to_numpy().astype(np.int64) * (1 << 32) + number, offset=offset)

    file_row = F.xxhash64("_metadata.file_path", "_metadata.row_index")  # spreads pieces whose doc_id is missing or repeated
    dealt = pieces.select("*", F.pmod(file_row, F.lit(groups)).cast("int").alias("_group"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInPandas(place, f"{fields}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, docs: DataFrame, vocabulary_path: str, end_id: int | None = None,
                   capacity: Capacity = Capacity()) -> DataFrame:
    """Packs whole documents: the columns of ``cut_into_pieces`` with ``sequence_id`` and ``offset``."""
    pieces = stored(cut_into_pieces(spark, docs, vocabulary_path, capacity.tokens, end_id), "pieces")
    return pack_pieces(pieces, capacity)
