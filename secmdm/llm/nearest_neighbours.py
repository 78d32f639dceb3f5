"""Nearest neighbours by cosine, found through low-dimensional projections.

Every vector is scaled to length 1 and projected on a few random directions drawn from the normal
distribution. That distribution is stable: the squared distance of two projections, divided by the
squared distance of the vectors, follows a chi-square distribution, however many dimensions the vectors
have. The projections are indexed by a kd-tree. A query takes the leaves of the tree by rising distance
and verifies the vectors in them, until the next leaf is so far away that the chi-square distribution
leaves little chance that it holds a vector nearer than those found.

The upper levels of the tree cut the table into cells, fitted on a sample; the lower ones are built in
tasks, a block of vectors at a time. Queries first search their own cell, and then those other cells
that the test does not rule out. Equal vectors are searched once, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from secmdm.llm.storage import groups, stored
from secmdm.llm.vectors import batch_rows, common_shape, dense_rows

#: Blocks of vectors that a Python worker receives at once.
BLOCKS_AT_ONCE = 4

#: Stands for no vec_id in the lists of ids; it sorts last.
NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Index:
    """``dimensions`` of the projections, an even number, and ``certainty`` of the stopping test.

    Cells are fitted on about ``sample`` vectors and hold about ``block`` vectors each while there are fewer
    than ``most_cells`` of them; larger cells are searched as several blocks. Leaves hold up to ``leaf``
    vectors, and blocks of queries ``together``.
    """

    dimensions: int = 12
    certainty: float = 0.97
    sample: int = 20_000
    block: int = 4_096
    most_cells: int = 1_024
    leaf: int = 256
    together: int = 512

    @property
    def reach(self) -> float:
        """How far the search goes: the quantile of the chi-square distribution at ``certainty``."""
        low, high = 0.0, 1e3
        for _ in range(60):
            middle = (low + high) / 2
            below = 1 - exp(-middle / 2) * sum((middle / 2) ** i / factorial(i) for i in range(self.dimensions // 2))
            low, high = (middle, high) if below < self.certainty else (low, middle)
        return high


@dataclass(frozen=True)
class Tree:
    """A kd-tree over projected points: the points' order, and each leaf's end in it and bounding box."""

    order: np.ndarray
    ends: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray, leaf: int) -> Tree:
        order, ends = np.arange(len(points)), []
        waiting = [(0, len(points))]
        while waiting:
            start, end = waiting.pop()
            inside = points[order[start:end]]
            if end - start <= leaf:
                ends.append(end)
                continue
            middle = (end - start) // 2
            widest = np.ptp(inside, axis=0).argmax()
            order[start:end] = order[start:end][np.argpartition(inside[:, widest], middle)]
            waiting += [(start + middle, end), (start, start + middle)]
        starts = [0, *ends[:-1]]
        return cls(order, np.array(ends), np.minimum.reduceat(points[order], starts), np.maximum.reduceat(points[order], starts))

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distances between points and the leaves' boxes."""
        return box_distances(points, self.low, self.high)


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    out = np.zeros((len(points), len(low)))
    for d in range(points.shape[1]):
        x = points[:, d, None]
        out += np.maximum(np.maximum(low[:, d] - x, x - high[:, d]), 0) ** 2
    return out


@dataclass(frozen=True)
class Cells:
    """The upper levels of the tree: ``splits`` holds the dimension and the value at which each inner node
    cuts, in the order of a heap."""

    splits: list[tuple[int, float]]
    dimensions: int

    @classmethod
    def fitted(cls, points: np.ndarray, levels: int) -> Cells:
        splits: list[tuple[int, float]] = []
        parts = [points]
        for _ in range(levels):
            below = []
            for part in parts:
                widest = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
                value = float(np.median(part[:, widest])) if len(part) else 0.0
                splits.append((widest, value))
                below += [part[part[:, widest] < value], part[part[:, widest] >= value]]
            parts = below
        return cls(splits, points.shape[1])

    def of(self, points: np.ndarray) -> np.ndarray:
        """The number of the cell that holds each point."""
        node = np.zeros(len(points), np.int64)
        dimension, value = (np.array(x) for x in zip(*self.splits)) if self.splits else (None, None)
        while len(node) and node[0] < len(self.splits):
            node = 2 * node + 1 + (points[np.arange(len(points)), dimension[node]] >= value[node])
        return node - len(self.splits)

    def boxes(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each cell begins and ends; those at the rim have no end."""
        boxes = [(np.full(self.dimensions, -np.inf), np.full(self.dimensions, np.inf))]
        for at, (dimension, value) in enumerate(self.splits):
            low, high = boxes[at]
            left, right = high.copy(), low.copy()
            left[dimension] = right[dimension] = value
            boxes += [(low, left), (right, high)]
        low, high = zip(*boxes[len(self.splits):])
        return np.array(low), np.array(high)


def best_ids(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of each row: highest score first, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


def search(queries: np.ndarray, projected: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray, tree: Tree, k: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Scores and vec_ids of the ``k`` best of ``vectors`` for each query, -2 and ``NO_ID`` where there are fewer.

    ``vectors`` and ``ids`` are in the tree's order. Scores below ``least`` are of no interest.
    """
    scores, found = np.full((len(queries), k), -2.0), np.full((len(queries), k), NO_ID)
    row = np.full((len(queries), k), -1)
    distances = tree.distances(projected)
    visits = np.argsort(distances, axis=1)
    starts = np.append(0, tree.ends[:-1])
    for turn in range(visits.shape[1]):
        leaf = visits[:, turn]
        worst = np.maximum(scores[:, -1], least)
        going = np.flatnonzero(distances[np.arange(len(queries)), leaf] <= reach * (2 - 2 * worst))
        if not len(going):
            break
        going = going[np.argsort(leaf[going], kind="stable")]
        for same in np.split(going, np.flatnonzero(np.diff(leaf[going])) + 1):
            inside = slice(starts[leaf[same[0]]], tree.ends[leaf[same[0]]])
            near = queries[same] @ vectors[inside].T
            better = (near >= worst[same, None]).any(axis=1)
            same, near = same[better], near[better]
            all_scores = np.hstack([scores[same], near])
            all_ids = np.hstack([found[same], np.broadcast_to(ids[inside, 0], near.shape)])
            all_rows = np.hstack([row[same], np.broadcast_to(np.arange(inside.start, inside.stop), near.shape)])
            order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            scores[same], found[same], row[same] = (np.take_along_axis(x, order, axis=1) for x in (all_scores, all_ids, all_rows))
    copies = np.where(row[..., None] >= 0, ids[row], NO_ID).reshape(len(queries), -1)
    return best_ids(np.where(copies == NO_ID, -2.0, np.repeat(scores, ids.shape[1], axis=1)), copies, k)


@dataclass(frozen=True)
class Space:
    """What all steps of a search share: the vectors' length, the directions of the projection, the cells,
    and how many vec_ids are kept of equal vectors and of each query's best."""

    index: Index
    length: int
    directions: np.ndarray
    cells: Cells
    keep: int

    def matrix(self, held: bytes | list[bytes]) -> np.ndarray:
        return np.frombuffer(held if isinstance(held, bytes) else b"".join(held)).reshape(-1, self.length)


def _unit_vectors(source: DataFrame, length: int) -> DataFrame:
    """``vec_id, key, unit``: the usable vectors scaled to length 1; equal vectors have equal keys."""
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, matrix = dense_rows(batch.column(1), length)
            largest = np.abs(matrix).max(axis=1, initial=0)
            places, matrix = places[largest > 0], matrix[largest > 0] / largest[largest > 0, None]  # keeps squares within range
            held = [x.tobytes() for x in matrix / np.linalg.norm(matrix, axis=1, keepdims=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(places)), pa.array([xxh3_128_digest(x) for x in held], pa.binary()), pa.array(held, pa.binary())],
                                             names=["vec_id", "key", "unit"])

    return source.mapInArrow(scale, "vec_id long, key binary, unit binary")


def _in_cells(units: DataFrame, space: Space, rows: int) -> DataFrame:
    """``units`` with their cell, in groups (``cell, deal``) of about ``rows`` at most; a group lies in one task, in order."""
    columns = {name: kind for name, kind in units.dtypes}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = space.cells.of(space.matrix(batch.column("unit").to_pylist()) @ space.directions)
            yield pa.RecordBatch.from_arrays([pa.array(found), *batch.columns], names=["cell", *batch.schema.names])

    placed = stored(units.mapInArrow(place, ", ".join(f"{n} {k}" for n, k in {"cell": "bigint", **columns}.items())), "placed-vectors")
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / rows).alias("deals"))
    dealt = placed.join(F.broadcast(sizes), "cell").withColumn("deal", F.pmod(F.xxhash64("key"), "deals"))  # a row for each cell at most
    return dealt.select("cell", "deal", *columns).repartition("cell", "deal").sortWithinPartitions("cell", "deal")


def _vector_blocks(units: DataFrame, space: Space) -> DataFrame:
    """The index: blocks of different vectors, each with the leaves of a tree and the smallest vec_ids of each vector."""
    smallest = F.dense_rank().over(Window.partitionBy("key").orderBy("vec_id"))
    different = units.withColumn("nth", smallest).where(F.col("nth") <= space.keep).groupBy("key").agg(
        F.sort_array(F.collect_set("vec_id")).alias("ids"), F.first("unit").alias("unit"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (cell, deal), members in groups(batches, 2):
            _, ids, held = zip(*members)
            matrix = space.matrix(list(held))
            tree = Tree.over(matrix @ space.directions, space.index.leaf)
            padded = np.array([[*some, *[NO_ID] * (space.keep - len(some))] for some in ids], np.int64)
            arrays = (padded[tree.order], matrix[tree.order], tree.ends, tree.low, tree.high)
            yield pa.RecordBatch.from_arrays([pa.array([cell]), pa.array([deal]), *[pa.array([x.tobytes()], pa.binary()) for x in arrays]],
                                             names=["cell", "deal", "ids", "units", "ends", "low", "high"])

    return stored(_in_cells(different, space, space.index.block).mapInArrow(
        build, "cell long, deal long, ids binary, units binary, ends binary, low binary, high binary"), "vector-blocks")


def _query_blocks(units: DataFrame, space: Space) -> DataFrame:
    """Blocks of different query vectors of one cell."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (cell, _), members in groups(batches, 2):
            keys, held = zip(*members)
            yield pa.RecordBatch.from_arrays([pa.array([cell]), pa.array([keys], pa.list_(pa.binary())), pa.array([b"".join(held)], pa.binary())],
                                             names=["home", "keys", "queries"])

    different = units.groupBy("key").agg(F.first("unit").alias("unit"))
    return stored(_in_cells(different, space, space.index.together).mapInArrow(build, "home long, keys array<binary>, queries binary"), "query-blocks")


def _compared(row: dict, space: Space, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best of a block's vectors for each query of a joined row."""
    low, high = (np.frombuffer(row[x]).reshape(-1, space.index.dimensions) for x in ("low", "high"))
    tree = Tree(np.empty(0), np.frombuffer(row["ends"], np.int64), low, high)
    queries = space.matrix(row["queries"])
    ids = np.frombuffer(row["ids"], np.int64).reshape(-1, space.keep)
    return search(queries, queries @ space.directions, least, space.matrix(row["units"]), ids, tree, space.keep, space.index.reach)


def _with_reached_cells(queries: DataFrame, blocks: DataFrame, space: Space) -> DataFrame:
    """For each cell the queries that can have better ones in it, with a score that each query's best are sure
    to reach, taken from one block of their own cell."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = space.cells.boxes()
        for batch in batches:
            for row in batch.to_pylist():
                points = space.matrix(row["queries"]) @ space.directions
                least = np.full(len(points), -2.0)
                if row["units"] is not None:
                    least = _compared(row, space, least)[0][:, -1] - 1e-9  # the same product can differ in its last bits
                near = box_distances(points, low, high) <= space.index.reach * (2 - 2 * least[:, None])
                keys, vectors = pa.array(row["keys"], pa.binary()), space.matrix(row["queries"])
                for cell in np.flatnonzero(near.any(axis=0)):
                    going = np.flatnonzero(near[:, cell])
                    yield pa.RecordBatch.from_arrays([pa.array([cell]), pa.array([keys.take(pa.array(going)).to_pylist()], pa.list_(pa.binary())), *[
                        pa.array([x[going].tobytes()], pa.binary()) for x in (vectors, least)]], names=["cell", "keys", "queries", "least"])

    first = blocks.where("deal = 0").withColumnRenamed("cell", "home").drop("deal")
    return queries.join(first.hint("merge"), "home", "left").mapInArrow(bound, "cell long, keys array<binary>, queries binary, least binary")


def nearest_neighbours(table: DataFrame, k: int = 5, every: int = 50, index: Index = Index(), vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest of all other vectors for each id divisible by ``every``.

    The score is the cosine. Ranks count from 1, ties go to the smaller vec_id. Each true neighbour is found
    with a probability of ``index.certainty`` at least. Vectors that are null or zero, hold null or
    non-finite entries, do not have the most common length or have no vec_id take no part. A row that
    repeats an id and its vector counts once; of different vectors with one id each is searched for, and
    none is a neighbour of the others. Other columns are ignored.
    """
    spark = table.sparkSession
    source = table.where(F.col(vec_id).isNotNull()).select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    count, length = common_shape(source, "vector")
    directions = np.random.default_rng(11).standard_normal((length, index.dimensions))
    part = int(min(1.0, index.sample / max(count, 1)) * 1_000_000)
    drawn = _unit_vectors(source.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < part), length).select("unit").collect()
    drawn = np.frombuffer(b"".join(bytes(row["unit"]) for row in drawn)).reshape(len(drawn), length)
    levels = max(1, min(index.most_cells, count // index.block)).bit_length() - 1
    space = Space(index, length, directions, Cells.fitted(np.unique(drawn, axis=0) @ directions, levels), k + 1)

    asked = stored(_unit_vectors(source.where(F.col("vec_id") % every == 0), length), "queries")
    with batch_rows(spark, BLOCKS_AT_ONCE * 256):
        blocks, queries = _vector_blocks(_unit_vectors(source, length), space), _query_blocks(asked, space)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                scores, ids = _compared(row, space, np.frombuffer(row["least"]))
                found = ids != NO_ID
                keys = np.repeat(np.arange(len(ids)), found.sum(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(row["keys"], pa.binary()).take(pa.array(keys)), pa.array(ids[found]), pa.array(scores[found])], names=["key", "vec_id", "score"])

    with batch_rows(spark, BLOCKS_AT_ONCE):
        # Blocks meet in a shuffle. Their files can be much smaller than the rows, so a choice by file size could
        # broadcast every query once for each cell that it reaches.
        reached = _with_reached_cells(queries, blocks, space)
        found = stored(reached.join(blocks.hint("merge"), "cell").mapInArrow(compare, "key binary, vec_id long, score double"), "candidates")

    best = [F.desc("score"), F.asc("vec_id")]
    answers = found.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy(*best))).where(F.col("rank") <= space.keep)
    answers = answers.select("key", "vec_id", "score").hint("rebalance")
    pairs = asked.select(F.col("vec_id").alias("query_id"), "key").distinct().join(answers, "key").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id", "key").orderBy(*best))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
