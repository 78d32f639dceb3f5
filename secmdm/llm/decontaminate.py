"""Benchmark decontamination: documents that hold a test item's text, copied or edited.

Seeds are short runs of words, some with a gap, so that they survive close edits. A stretch of a document
that shares a certain part of an item's seeds is a candidate for it. Which documents share that many is
found through the item's rarer seeds alone: who has the required number of all seeds also has the rest of
that number among the rarer ones. A Smith-Waterman alignment of the item with the stretch gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from secmdm.llm.shingles import ngram_numbers, word_numbers
from secmdm.llm.storage import prepare_text_session, stored

#: Bits of the filter that tells which n-grams may belong to a test item: 2 MB whatever the benchmark's size.
FILTER_BITS = 1 << 24


def align(item: np.ndarray, words: np.ndarray, match: int = 2, mismatch: int = -1, gap: int = -1) -> float:
    """The best Smith-Waterman score of two number sequences, as a share of the item's own score.

    Row by row: a cell is reached from above or diagonally, or by a gap along the row, which is a
    running maximum because each step costs the same.
    """
    if not len(item) or not len(words):
        return 0.0
    steps = np.arange(len(words) + 1) * gap
    row = np.zeros(len(words) + 1, np.int64)
    best = 0
    for number in item:
        new = np.maximum(row + gap, 0)
        np.maximum(new[1:], row[:-1] + np.where(words == number, match, mismatch), out=new[1:])
        row = np.maximum.accumulate(new - steps) + steps
        best = max(best, int(row.max()))
    return best / (match * len(item))


def _words(text: str | None) -> np.ndarray:
    numbers = word_numbers((text or "").split())
    return numbers[numbers != 0]


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The seeds of a text and the word at which each begins: three words in turn, and three of four.

    A text with fewer words has one seed, the whole text.
    """
    close = ngram_numbers(words, 3)
    apart = ngram_numbers(words, 2)[:-2] * np.uint64(3) + words[3:] if len(words) > 3 else words[:0]
    return np.concatenate([close, apart]), np.concatenate([np.arange(len(close)), np.arange(len(apart))])


def _items(benchmark: DataFrame, least_shared: float) -> DataFrame:
    """``item, item_id, words, needed, seeds``: a row for each test item, and how many seeds a copy has to share."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [_words(t) for t in batch.column(1).to_pylist()]
            own = [np.unique(seeds(w)[0].astype(np.int64)) for w in words]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([w.tobytes() for w in words], pa.binary()), pa.array([max(1, int(least_shared * len(x))) for x in own], pa.int32()),
                pa.array([x.tolist() for x in own], pa.list_(pa.int64()))], names=["item_id", "words", "needed", "seeds"])

    return benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(
        cut, "item_id long, words binary, needed int, seeds array<long>").where(F.size("seeds") > 0).withColumn("item", F.monotonically_increasing_id())


def _regions(docs: DataFrame, may_match: np.ndarray, needed: int, reach: int) -> DataFrame:
    """``region, doc_id, words, seeds``: the stretches of each text with at least ``needed`` seeds that pass the filter.

    A stretch goes ``reach`` words beyond its first and last seed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(may_match, bitorder="little"))
    mask = np.uint64(len(may_match) - 1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = _words(text)
                grams, at = seeds(words)
                slots = grams & mask
                hits = np.flatnonzero(bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1)
                hits = hits[np.argsort(at[hits], kind="stable")]
                for run in np.split(hits, np.flatnonzero(np.diff(at[hits]) > 2 * reach) + 1):
                    found = np.unique(grams[run].astype(np.int64))
                    if len(found) >= needed:
                        start, end = max(int(at[run[0]]) - reach, 0), int(at[run[-1]]) + 4 + reach
                        rows.append((doc_id, words[start:end].tobytes(), found.tolist()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=["doc_id", "words", "seeds"])

    types = [pa.int64(), pa.binary(), pa.list_(pa.int64())]
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, "doc_id long, words binary, seeds array<long>")
    return found.withColumn("region", F.monotonically_increasing_id())


def _candidates(regions: DataFrame, items: DataFrame) -> DataFrame:
    """``region, item`` where the region has the item's needed number of seeds.

    Half of that number, the seeds most common in the corpus, need not be looked up.
    """
    hits = regions.select("region", F.explode("seeds").alias("seed"))
    own = items.select("item", "needed", F.explode("seeds").alias("seed"))
    known = own.select("seed").distinct()
    frequency = hits.join(known, "seed").groupBy("seed").agg(F.count("*").alias("regions"))
    commonest = F.row_number().over(Window.partitionBy("item").orderBy(F.desc_nulls_last("regions"), "seed"))  # one item's seeds
    rarer = own.join(frequency, "seed").withColumn("nth", commonest).withColumn("skipped", F.floor(F.col("needed") / 2)).where("nth > skipped")
    shared = hits.join(rarer.select("seed", "item", (F.col("needed") - F.col("skipped")).alias("left")), "seed")
    return shared.groupBy("region", "item").agg(F.count("*").alias("found"), F.first("left").alias("left")).where("found >= left").select("region", "item")


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5, least_shared: float = 0.1) -> DataFrame:
    """``doc_id, item_id, score``: documents that hold at least ``least_score`` of a test item.

    A whole copy scores 1; each edited word costs up to three halves of a word. A copy is found if it keeps
    ``least_shared`` of the item's seeds. Case and punctuation do not count. An item of fewer than three words
    is found only where it is the whole text. Items and documents that are null or without words match
    nothing; repeated rows count once. Of items with one item_id, or without one, the best score counts.
    Columns other than ``doc_id``, ``item_id`` and ``text`` are ignored.
    """
    prepare_text_session(docs.sparkSession)
    items = stored(_items(benchmark, least_shared), "benchmark-items")
    limits = items.agg(F.max(F.octet_length("words") / 8).cast("int").alias("longest"), F.min("needed").alias("needed")).first()
    slots = items.select(F.explode("seeds").alias("seed")).select(F.col("seed").bitwiseAND(F.lit(FILTER_BITS - 1)).cast("int").alias("slot")).distinct().toPandas()["slot"]  # at most FILTER_BITS
    may_match = np.zeros(FILTER_BITS, np.uint8)
    may_match[slots.to_numpy(np.int64)] = 1

    regions = stored(_regions(docs, may_match, limits["needed"] or 1, (limits["longest"] or 0) + 4), "regions")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(np.frombuffer(item, np.uint64), np.frombuffer(text, np.uint64)) for item, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            # No alignment scores more than the share of the item's words that the text has at all.
            scores = [align(item, text) if np.isin(item, text).mean() >= least_score else 0.0 for item, text in pairs]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores, pa.float64())], names=["doc_id", "item_id", "score"])

    texts = items.select("item", "item_id", F.col("words").alias("item_words"))
    pairs = _candidates(regions, items).join(regions.select("region", "doc_id", "words"), "region").join(texts, "item").select("doc_id", "item_id", "item_words", "words")
    return (pairs.mapInArrow(score, "doc_id long, item_id long, score double").groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))
            .where(F.col("score") >= least_score))
