"""Near duplicates: texts whose sets of word n-grams have a Jaccard similarity of at least a threshold.

Each text gets a MinHash sketch. Texts that agree on one band of it meet in a bucket; a pair's
sketches are compared a part at a time, and the pair is dropped once the posterior probability
that its similarity reaches the threshold is below a tolerance. What is left is verified on the
n-gram sets themselves.

Texts with the same n-gram set are handled as one, with a count. Pairs of texts never become rows: a
bucket is dealt out in blocks of bounded size, and each row holds whole blocks. A text is compared
within its own block at once; where a bucket has several blocks, those are joined with each other.
Each text reports its number of links and the smallest text that it hangs together with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from secmdm.functions.groups import with_group_figures
from secmdm.llm.shingles import shingle_set
from secmdm.llm.storage import groups, prepare_text_session, stored
from secmdm.llm.vectors import batch_rows
from secmdm.operators.entities import connected_components


#: Pairs of blocks that a Python worker receives at once.
PAIRS_AT_ONCE = 8

BLOCK = ("band", "bucket", "own")


@dataclass(frozen=True)
class Similarity:
    """What counts as near: ``words`` per n-gram and the least Jaccard similarity.

    Texts that are exactly as similar as the threshold meet in no bucket with probability
    ``(1 - threshold ** rows) ** bands``, by default 3 in a million. ``tolerance`` is the posterior
    probability below which a pair is dropped unverified. ``block`` bounds the texts per block.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows: int = 4
    tolerance: float = 1e-5
    step: int = 32
    block: int = 200


def sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """The MinHash values of a non-empty set of 64-bit numbers, as unsigned 32-bit numbers."""
    factors = np.random.default_rng(7).integers(1, 1 << 63, size, dtype=np.uint64) | np.uint64(1)
    least = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 512):
        np.minimum(least, (shingles[i:i + 512, None] * factors).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype("<u4")


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest matches among ``compared`` MinHash values with which a pair is still of interest.

    From a uniform prior, the similarity after m matches in n is Beta(m + 1, n - m + 1); that it
    reaches the threshold is as likely as at most m successes in n + 1 trials at the threshold.
    """
    below = 0.0
    for m in range(compared + 1):
        below += comb(compared + 1, m) * threshold ** m * (1 - threshold) ** (compared + 1 - m)
        if below >= tolerance:
            return m
    return compared


def surviving_pairs(sketches: np.ndarray, side: np.ndarray, band: int, within: bool, rule: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that meet first in ``band`` and that no comparison of sketches rules out.

    ``within`` compares all texts with each other, else those of one ``side`` with the other's.
    """
    if within:
        a, b = np.triu_indices(len(sketches), 1)
    else:
        a, b = (x.ravel() for x in np.meshgrid(np.flatnonzero(~side), np.flatnonzero(side), indexing="ij"))
    for earlier in range(band):
        cut = slice(earlier * rule.rows, (earlier + 1) * rule.rows)
        new = (sketches[a, cut] != sketches[b, cut]).any(axis=1)
        a, b = a[new], b[new]
    matches = np.zeros(len(a), np.int64)
    for start in range(0, sketches.shape[1], rule.step):
        end = min(start + rule.step, sketches.shape[1])
        matches += (sketches[a, start:end] == sketches[b, start:end]).sum(axis=1)
        likely = matches >= least_matches(end, rule.threshold, rule.tolerance)
        a, b, matches = a[likely], b[likely], matches[likely]
    return a, b


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[element] > 1
    number = (np.cumsum(times > 1) - 1)[element[common]]
    owner = owner[common]
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
        lo, hi = np.searchsorted(number, [start, start + 4096])
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owner[lo:hi], number[lo:hi] - start] = 1
        shared += holds @ holds.T
    return shared


def _smallest_reached(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``ids`` the smallest id that the index pairs connect it with."""
    root = ids.copy()
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        if (root == before).all():
            return root


def find_near_duplicates(docs: DataFrame, rule: Similarity = Similarity(), row_key: str | None = None) -> DataFrame:
    """``doc_id, class_id, n_links, kept`` of every row of ``docs``.

    ``n_links`` counts the other rows that are at least as similar as the threshold, copies
    included. A class holds what links connect; ``class_id`` is its smallest doc_id, and that row is
    the one ``kept``, of repeated rows one. Case and punctuation do not count; a text with fewer
    words than an n-gram is one n-gram; a text without words, or null, is a class of its own. Rows
    without doc_id take part and come last in their class. ``row_key`` names a column of unique longs,
    which the result then has too; without it the texts are written once more, to number the rows.
    Other columns of ``docs`` are ignored.
    """
    prepare_text_session(docs.sparkSession)
    size = rule.bands * rule.rows

    def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sketches = [], []
            for text in batch.column(2).to_pylist():
                shingles = shingle_set(text or "", rule.words)
                keys.append(xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                sketches.append(sketch(shingles, size).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())],
                                             names=["row", "doc_id", "text_key", "sketch"])

    row = F.col(row_key) if row_key else F.monotonically_increasing_id()
    numbered = docs.select(row.alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    if not row_key:
        numbered = stored(numbered, "numbered-texts")
    sketched = stored(numbered.mapInArrow(sketch_texts, "row long, doc_id long, text_key binary, sketch binary"), "sketches")
    texts = stored(sketched.where("text_key is not null").groupBy("text_key")
                   .agg(F.min("row").alias("id"), F.count("*").alias("copies"), F.first("sketch").alias("sketch")), "texts")

    links = _links(numbered, texts, rule)
    edges = links.where("id != root").select(F.col("id").alias("src"), F.col("root").alias("dst"))
    nodes = edges.select(F.col("src").alias("node_id")).union(edges.select("dst")).distinct()
    classes = connected_components(nodes, edges).withColumnsRenamed({"node_id": "id", "label": "class"})
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    by_text = texts.select("text_key", "id", "copies").join(classes, "id", "left").join(counts, "id", "left").select(
        "text_key", F.coalesce("class", "id").alias("class"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    rows = stored(sketched.select("row", "doc_id", "text_key").join(by_text, "text_key", "left").select(
        "row", "doc_id", F.coalesce("class", "row").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links")), "classes")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("stays")
    return with_group_figures(rows, ["class"], first).select(
        "doc_id", F.col("stays.doc_id").alias("class_id"), "n_links", (F.col("row") == F.col("stays.row")).alias("kept"),
        *([F.col("row").alias(row_key)] if row_key else []))


def _linked(band: int, low: list[tuple], high: list[tuple], rule: Similarity) -> np.ndarray:
    """``id, root, links`` of the texts (id, copies, sketch, n-grams) of one block, or of two, that have links."""
    ids, copies, sketches, sets = zip(*low, *high)
    a, b = surviving_pairs(_matrix(sketches), np.arange(len(ids)) >= len(low), band, not high, rule)
    if not len(a):
        return np.empty((0, 3), np.int64)
    used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(place, 2)
    sets = [np.frombuffer(sets[i], np.uint64) for i in used]
    sizes, times = np.array([len(s) for s in sets]), np.array(copies)[used]
    both = shared_counts(sets)[a, b]
    near = both >= rule.threshold * (sizes[a] + sizes[b] - both) - 1e-6
    a, b = a[near], b[near]
    links = np.bincount(a, times[b], len(used)) + np.bincount(b, times[a], len(used))
    ids = np.array(ids)[used]
    return np.column_stack([ids, _smallest_reached(ids, a, b), links.astype(np.int64)])[links > 0]


def _link_batch(found: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found).T], names=["id", "root", "links"])


def _links(numbered: DataFrame, texts: DataFrame, rule: Similarity) -> DataFrame:
    """``id, root, links``: verified links of each text, in part sums, and a text it is connected to."""
    width = 4 * rule.rows
    hashes = F.array(*[F.xxhash64(F.lit(b), F.substring("sketch", b * width + 1, width)) for b in range(rule.bands)])
    members = texts.select("id", F.posexplode(hashes).alias("band", "bucket"))
    shared = members.groupBy("band", "bucket").agg(F.ceil(F.count("*") / rule.block).cast("int").alias("blocks"), F.count("*").alias("size"))
    shared = shared.where("size > 1").drop("size").hint("rebalance")
    dealt = members.join(shared, ["band", "bucket"]).select("band", "bucket", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("own"), "blocks", "id")

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for key, rows in groups(batches, 3):
            blocks, ids, sketches = zip(*rows)
            picked = range(len(ids))  # of several blocks all are compared with other blocks later
            if blocks[0] == 1:
                picked = np.union1d(*surviving_pairs(_matrix(sketches), np.zeros(len(ids), bool), key[0], True, rule)).tolist()
            out += [(*key, blocks[0], ids[i]) for i in picked]
            if len(out) > 10_000:
                yield _batch(out, [*BLOCK, "blocks", "id"], [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int64()])
                out = []
        if out:
            yield _batch(out, [*BLOCK, "blocks", "id"], [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int64()])

    met = dealt.join(texts.select("id", "sketch"), "id").select(*BLOCK, "blocks", "id", "sketch")
    likely = stored(met.repartition(*BLOCK).sortWithinPartitions(*BLOCK).mapInArrow(prune, "band int, bucket long, own int, blocks int, id long"), "likely-links")

    def with_sets(found: DataFrame) -> DataFrame:
        sets = _shingle_sets(numbered, texts.join(found.select("id").distinct(), "id"), rule)
        return found.join(sets, "id").select(*BLOCK, "blocks", "id", "copies", "sketch", "shingles")

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = [np.empty((0, 3), np.int64)]
        for key, members in groups(batches, 3):
            out.append(_linked(key[0], [m[1:] for m in members], [], rule))
            if len(out) > 1_000:
                yield _link_batch(out)
                out = out[:1]
        yield _link_batch(out)

    near = with_sets(likely).repartition(*BLOCK).sortWithinPartitions(*BLOCK).mapInArrow(within, "id long, root long, links long")
    return stored(near, "links-within").unionByName(_links_between(with_sets(likely.where("blocks > 1")), rule))


def _links_between(rows: DataFrame, rule: Similarity) -> DataFrame:
    """The links between different blocks of one bucket: each row of the join holds two whole blocks."""
    text = F.struct("id", "copies", "sketch", "shingles")
    blocks = stored(rows.groupBy(*BLOCK, "blocks").agg(F.collect_list(text).alias("texts")), "text-blocks")
    later = blocks.select("band", "bucket", F.col("own").alias("other"), F.col("texts").alias("others"))
    pairs = blocks.where("own < blocks - 1").withColumn("other", F.explode(F.sequence(F.col("own") + 1, F.col("blocks") - 1))).join(later, ["band", "bucket", "other"])

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                low, high = ([tuple(text.values()) for text in pair[side]] for side in ("texts", "others"))
                found = _linked(pair["band"], low, high, rule)
                if len(found):
                    first = np.isin(found[:, 0], [text[0] for text in low])
                    parts = [found[first], found[~first]]
                    yield _batch([(pair["band"], pair["bucket"], own, part.tobytes()) for own, part in zip((pair["own"], pair["other"]), parts)],
                                 [*BLOCK, "found"], [pa.int32(), pa.int64(), pa.int32(), pa.binary()])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groups(batches, 3):
            found = np.concatenate([np.frombuffer(part, np.int64).reshape(-1, 3) for part, in parts])
            ids, place = np.unique(found[:, 0], return_inverse=True)
            root, links = ids.copy(), np.zeros(len(ids), np.int64)
            np.minimum.at(root, place, found[:, 1])
            np.add.at(links, place, found[:, 2])
            # What a text is connected to through other blocks hangs together too; each such pair is told once.
            tied = np.unique(np.column_stack([found[:, 1], root[place]]), axis=0)
            tied = tied[tied[:, 0] != tied[:, 1]]
            yield _link_batch([np.column_stack([ids, root, links]), np.column_stack([tied, np.zeros(len(tied), np.int64)])])

    with batch_rows(rows.sparkSession, PAIRS_AT_ONCE):
        found = stored(pairs.select(*BLOCK, "texts", "other", "others").mapInArrow(between, "band int, bucket long, own int, found binary"), "links-between")
    return stored(found.repartition(*BLOCK).sortWithinPartitions(*BLOCK).mapInArrow(add_up, "id long, root long, links long"), "added-links")


def _shingle_sets(numbered: DataFrame, wanted: DataFrame, rule: Similarity) -> DataFrame:
    """``id, copies, sketch, shingles`` of the ``wanted`` texts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text or "", rule.words).tobytes() for text in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sets, pa.binary())], names=["id", "copies", "sketch", "shingles"])

    found = numbered.select(F.col("row").alias("id"), "text").join(wanted, "id").select("id", "copies", "sketch", "text")
    return found.mapInArrow(cut, "id long, copies long, sketch binary, shingles binary")


def _matrix(sketches: tuple[bytes, ...]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), "<u4").reshape(len(sketches), -1)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names)
