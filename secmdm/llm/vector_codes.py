"""Vectors as short codes: each is cut into parts, and each part is named by the nearest codebook entry.

The codebooks are fitted by rounds of assigning every part to its nearest entry and moving the entries
to the mean of their parts. Most of that work is avoided by geometry: a task sorts the parts of a chunk
of vectors along a Hilbert curve and cuts the order into small blocks of neighbours, each with the box
that bounds it and the sum of its parts. In a round, distances between box and entries leave a block a
short list of entries that can be nearest to any part in it. If that is one entry, the block's sum is
all that is needed; else small kernels compare the block's parts with the list alone. All of it is in
whole numbers, so the results do not depend on the order or the place of the work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secmdm.llm.storage import stored
from secmdm.llm.vectors import batch_rows, common_shape, dense_rows

#: Bits of a Hilbert key, and chunks that a Python worker receives at once.
KEY_BITS = 60
CHUNKS_AT_ONCE = 4


@dataclass(frozen=True)
class Coding:
    """Entries become ``floor(steps * entry)``. A vector has ``parts`` parts, whose lengths differ by one
    at most; each part has a codebook of up to ``entries`` (256 at most), fitted in ``rounds``. A task
    sorts ``chunk`` vectors at a time, in blocks of ``block``."""

    steps: int = 256
    parts: int = 16
    entries: int = 64
    rounds: int = 2
    chunk: int = 16_384
    block: int = 32

    @property
    def limit(self) -> float:
        """Vectors with larger entries take no part: their squared distances could exceed 64 bits."""
        return 2.0 ** 26 / self.steps

    def cut(self, numbers: np.ndarray) -> list[np.ndarray]:
        return np.array_split(numbers, self.parts, axis=1)


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Each point's place on the Hilbert curve through a grid of ``2 ** bits`` steps per dimension."""
    axes = [column.copy() for column in points.T.astype(np.int64)]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            flip = (axis >> level) & 1 == 1
            swap = np.where(flip, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(flip, low, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turned = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turned) >> level) & 1
    return keys


def curve_order(points: np.ndarray) -> np.ndarray:
    """An order in which neighbours in space are mostly neighbours in the list."""
    points = points[:, :KEY_BITS // 2]
    bits = min(10, KEY_BITS // max(points.shape[1], 1))
    low = points.min(axis=0)
    span = int((points.max(axis=0) - low).max(initial=0)) + 1
    return np.argsort(hilbert_keys((points - low) * ((1 << bits) - 1) // span, bits), kind="stable")


@dataclass(frozen=True)
class Blocks:
    """One part of a chunk's vectors in curve order, padded to whole blocks by repeating the last."""

    points: np.ndarray  # block, place, dimension
    counts: np.ndarray

    @classmethod
    def of(cls, ordered: np.ndarray, size: int) -> Blocks:
        n = len(ordered)
        blocks = -(-n // size)
        counts = np.minimum(size, n - np.arange(blocks) * size)
        padded = ordered[np.minimum(np.arange(blocks * size), n - 1)]
        return cls(padded.reshape(blocks, size, ordered.shape[1]).astype(np.int64), counts)

    def shortlists(self, book: np.ndarray) -> np.ndarray:
        """Which entries can be nearest to a part in each block: those whose least distance to its box is
        no more than the least of all entries' greatest distances to it."""
        low, high = self.points.min(axis=1)[:, None], self.points.max(axis=1)[:, None]
        outside = np.maximum(np.maximum(low - book, book - high), 0)
        across = np.maximum(np.abs(book - low), np.abs(book - high))
        return (outside ** 2).sum(axis=2) <= (across ** 2).sum(axis=2).min(axis=1, keepdims=True)

    def nearest(self, which: np.ndarray, listed: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part in blocks ``which``, and its squared distance. Ties go to the lower index."""
        length = int(listed[which].sum(axis=1).max(initial=1))
        candidates = np.argsort(~listed[which], axis=1, kind="stable")[:, :length]
        spare = ~np.take_along_axis(listed[which], candidates, axis=1)
        distances = np.zeros((len(which), self.points.shape[1], length), np.int64)
        for d in range(book.shape[1]):
            distances += (self.points[which, :, None, d] - book[candidates, d][:, None]) ** 2
        distances[np.broadcast_to(spare[:, None], distances.shape)] = np.iinfo(np.int64).max
        best = distances.argmin(axis=2)
        return np.take_along_axis(candidates, best, axis=1), np.take_along_axis(distances, best[..., None], axis=2)[..., 0]

    def by_list_length(self, listed: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """Blocks whose shortlists are about as long, from ``least`` on, a bounded number at a time."""
        lengths = np.ceil(np.log2(listed.sum(axis=1))).astype(int)
        for length in range(least, int(lengths.max(initial=0)) + 1):
            which = np.flatnonzero(lengths == length)
            step = max(1, (1 << 20) // (self.points.shape[1] << length))
            yield from (which[i:i + step] for i in range(0, len(which), step))

    def totals(self, book: np.ndarray) -> np.ndarray:
        """For each entry the sum of the parts nearest to it, and in the last column their number."""
        listed = self.shortlists(book)
        real = np.arange(self.points.shape[1]) < self.counts[:, None]
        sums = np.zeros((len(book), book.shape[1] + 1), np.int64)
        single = np.flatnonzero(listed.sum(axis=1) == 1)
        entry = listed[single].argmax(axis=1)
        np.add.at(sums[:, :-1], entry, np.where(real[single, :, None], self.points[single], 0).sum(axis=1))
        np.add.at(sums[:, -1], entry, self.counts[single])
        for which in self.by_list_length(listed, 1):
            entry = self.nearest(which, listed, book)[0][real[which]]
            np.add.at(sums[:, :-1], entry, self.points[which][real[which]])
            np.add.at(sums[:, -1], entry, 1)
        return sums


def _chunk_vectors(vectors: DataFrame, length: int, coding: Coding, label: str) -> DataFrame:
    """A row for each chunk: ids and labels in order, and for each part the order along the curve and the parts in it."""
    kind = dict(vectors.dtypes)[label]

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[pa.Array, pa.Array, np.ndarray]] = []

        def sorted_chunk(rows: int) -> pa.RecordBatch:
            ids, labels, numbers = pa.concat_arrays([h[0] for h in held]), pa.concat_arrays([h[1] for h in held]), np.concatenate([h[2] for h in held])
            held[:] = [(ids[rows:], labels[rows:], numbers[rows:])] if rows < len(ids) else []
            orders, points = [], []
            for part in coding.cut(numbers[:rows]):
                order = curve_order(part)
                orders.append(order.astype("<i4").tobytes())
                points.append(part[order].astype("<i4").tobytes())
            bounds = pa.array([0, min(rows, len(ids))], pa.int32())
            return pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(bounds, ids[:rows]), pa.ListArray.from_arrays(bounds, labels[:rows]),
                pa.array([orders], pa.list_(pa.binary())), pa.array([points], pa.list_(pa.binary())),
            ], names=["ids", "labels", "orders", "points"])

        for batch in batches:
            places, matrix = dense_rows(batch.column(2), length, coding.limit)
            if len(places):
                taken = pa.array(places)
                held.append((batch.column(0).take(taken), batch.column(1).take(taken), np.floor(matrix * coding.steps).astype(np.int32)))
            while sum(len(h[0]) for h in held) >= coding.chunk:
                yield sorted_chunk(coding.chunk)
        if held:
            yield sorted_chunk(coding.chunk)

    return vectors.mapInArrow(chunks, f"ids array<bigint>, labels array<{kind}>, orders array<binary>, points array<binary>")


def _blocks(batch: pa.RecordBatch, row: int, coding: Coding) -> Iterator[tuple[int, np.ndarray, Blocks]]:
    """Each part's number, order and blocks in a chunk."""
    for part, (order, points) in enumerate(zip(batch.column("orders")[row].as_py(), batch.column("points")[row].as_py())):
        order = np.frombuffer(order, "<i4")
        yield part, order, Blocks.of(np.frombuffer(points, "<i4").reshape(len(order), -1), coding.block)


def first_codebooks(vectors: DataFrame, length: int, coding: Coding) -> list[np.ndarray]:
    """The parts of the usable vectors with the smallest ids; ids that repeat are taken in the order of their vectors."""
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, matrix = dense_rows(batch.column(2), length, coding.limit)
            numbers = np.floor(matrix * coding.steps).astype(np.int64).tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(places)), pa.array(numbers, pa.list_(pa.int64()))], names=["id", "numbers"])

    first = vectors.mapInArrow(numbered, "id long, numbers array<long>").orderBy(F.asc_nulls_last("id"), "numbers").limit(coding.entries)
    rows = first.collect()
    return coding.cut(np.array([row["numbers"] for row in rows], np.int64).reshape(len(rows), length))


def compress_vectors(table: DataFrame, coding: Coding = Coding(), vector: str = "embedding", vec_id: str = "vec_id", label: str = "label") -> DataFrame:
    """``vec_id, label, code, error, codebooks_sha256`` of every usable vector of ``table``.

    ``code`` holds two hexadecimal digits for each part, ``error`` is the squared distance between the
    vector and what its code stands for, and the digest names the codebooks: all entries' numbers by part,
    entry and place, joined by commas. Vectors that are null, hold null or non-finite entries or entries of
    ``2 ** 26 / steps`` and more, or do not have the most common length take no part. With fewer vectors
    than entries the codebooks are smaller. Repeated rows count each time; null ids come last.
    """
    spark = table.sparkSession
    vectors = table.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    _, length = common_shape(vectors, "vector")
    books = first_codebooks(vectors, length, coding)
    chunks = stored(_chunk_vectors(vectors, length, coding, "label"), "vector-chunks")

    def task_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in books]
        for batch in batches:
            for row in range(len(batch)):
                for part, _, blocks in _blocks(batch, row, coding):
                    held[part] += blocks.totals(books[part])
        flat = np.concatenate([h.ravel() for h in held])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["cell", "value"])

    for _ in range(coding.rounds):
        with batch_rows(spark, CHUNKS_AT_ONCE):
            sums = dict(chunks.mapInArrow(task_totals, "cell long, value long").groupBy("cell").agg(F.sum("value")).collect())
        moved, start = [], 0
        for book in books:
            shape = (len(book), book.shape[1] + 1)
            total = np.array([sums.get(i, 0) for i in range(start, start + shape[0] * shape[1])], np.int64).reshape(shape)
            start += total.size
            moved.append(np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), book))
        books = moved

    digest = sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()

    def name_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, labels = batch.column("ids")[row].values, batch.column("labels")[row].values
                codes, errors = np.zeros((len(ids), coding.parts), np.uint8), np.zeros(len(ids), np.int64)
                for part, order, blocks in _blocks(batch, row, coding):
                    entry, distance = (np.zeros(blocks.points.shape[:2], np.int64) for _ in range(2))
                    listed = blocks.shortlists(books[part])
                    for which in blocks.by_list_length(listed, 0):
                        entry[which], distance[which] = blocks.nearest(which, listed, books[part])
                    codes[order, part] = entry.ravel()[:len(order)]
                    errors[order] += distance.ravel()[:len(order)]
                text = codes.tobytes().hex()
                width = 2 * coding.parts
                yield pa.RecordBatch.from_arrays([
                    ids, labels, pa.array([text[i:i + width] for i in range(0, len(text), width)], pa.string()),
                    pa.array(errors), pa.array([digest] * len(ids), pa.string()),
                ], names=["vec_id", "label", "code", "error", "codebooks_sha256"])

    with batch_rows(spark, CHUNKS_AT_ONCE):
        return stored(chunks.mapInArrow(name_parts, f"vec_id long, label {dict(table.dtypes)[label]}, code string, error long, codebooks_sha256 string"), "vector-codes")
