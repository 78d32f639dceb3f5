"""Document quality, learned from trusted good documents and unlabelled web text.

A linear model over word shapes and repetition is fitted by positive-unlabelled learning: with the
share of good documents (the class prior) known, the risk on bad ones follows from the unlabelled
text, and it is kept from going negative so that the model does not overfit the positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secmdm.llm.memo import Memo
from secmdm.llm.samples import hashed_share
from secmdm.llm.storage import prepare_text_session

#: Word shapes are counted in this many buckets.
SHAPES = 256
#: Further measures: repeated neighbours, distinct words, words that occur again after 2 to 4 words, length.
MEASURES = 6

_RUNS = (regex.compile(r"\p{Lu}+"), "A"), (regex.compile(r"[\p{L}\p{M}--A]+", regex.V1), "a"), (regex.compile(r"\p{N}+"), "0"), (regex.compile(r"(.)\1+"), r"\1")


def shape(word: str) -> str:
    """A word with each run of capitals as A, of other letters as a, of digits as 0, of a sign as one."""
    for run, sign in _RUNS:
        word = run.sub(sign, word)
    return word[:8]


def _number(word: str) -> int:
    """A word's hash in the upper bits and its shape's bucket in the lowest eight."""
    return xxhash.xxh64_intdigest(word) & ~0xFF | xxhash.xxh32_intdigest(shape(word)) % SHAPES


_numbers = Memo(_number)


def features(text: str) -> np.ndarray:
    """What the model sees of a whole text: shares of word shapes, and how much it repeats itself."""
    words = text.split()
    out = np.zeros(SHAPES + MEASURES, np.float32)
    if not words:
        return out
    n = len(words)
    numbers = np.fromiter(map(_numbers.take_over().__getitem__, words), np.uint64, n)
    out[:SHAPES] = np.sqrt(np.bincount((numbers & np.uint64(0xFF)).astype(np.int64), minlength=SHAPES) / n)
    for gap in range(1, 5):
        out[SHAPES + gap - 1] = (numbers[gap:] == numbers[:-gap]).sum() / n
    out[SHAPES + 4] = len(np.unique(numbers)) / n
    out[SHAPES + 5] = np.log1p(n) / 10
    return out


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 600, rate: float = 0.03, decay: float = 1e-5) -> np.ndarray:
    """Weights, the last one constant, that minimise the non-negative unbiased risk with sigmoid loss.

    The risk is ``prior`` times the loss of the positives as good, plus the loss of the unlabelled as
    bad less ``prior`` times that of the positives as bad. Where the second part is negative, only it
    is followed, upwards.
    """
    centre, scale = unlabelled.mean(axis=0), np.maximum(unlabelled.std(axis=0), 0.02)
    p, u = (np.hstack([(x - centre) / scale, np.ones((len(x), 1), np.float32)]) for x in (positive, unlabelled))
    w = np.zeros(p.shape[1])
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for turn in range(1, rounds + 1):
        good_p, good_u = 1 / (1 + np.exp(-p @ w)), 1 / (1 + np.exp(-u @ w))
        steep_p, steep_u = good_p * (1 - good_p), good_u * (1 - good_u)
        bad_slope = steep_u @ u / len(u) - prior * (steep_p @ p) / len(p)
        if good_u.mean() < prior * good_p.mean():
            slope = -bad_slope
        else:
            slope = bad_slope - prior * (steep_p @ p) / len(p)
        slope = slope + decay * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        w -= rate * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.999 ** turn)) + 1e-8)
    return np.append(w[:-1] / scale, w[-1] - w[:-1] @ (centre / scale))


def score_quality(docs: DataFrame, labels: DataFrame, unlabelled: DataFrame, sample_rows: int = 10_000) -> DataFrame:
    """``doc_id, score`` of every whole text of ``docs``: the probability that it is a good document.

    Of ``labels`` (``doc_id``, ``quality``) the good rows are the trusted positives, and the share of
    good rows estimates the class prior; bad rows teach nothing else. ``unlabelled`` gives the web
    text. About ``sample_rows`` texts of each are drawn by the hash of their id. Null texts count as
    empty. Without any label every score is 0.5. Repeated rows each give a row; other columns are
    ignored.
    """
    weights = learn_quality(docs, labels, unlabelled, sample_rows)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scorer(weights, False), "doc_id long, score double")


def learn_quality(docs: DataFrame, labels: DataFrame, unlabelled: DataFrame, sample_rows: int = 10_000) -> np.ndarray:
    """The weights of the quality model, as ``score_quality`` learns them."""
    prepare_text_session(docs.sparkSession)
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    total, good = known.agg(F.count("*"), F.coalesce(F.sum(F.col("quality").cast("long")), F.lit(0))).first()
    if not good:
        return np.zeros(SHAPES + MEASURES + 1)
    drawn = hashed_share(known, sample_rows, good)
    trusted = docs.where(drawn).select("doc_id", "text").join(known.where("quality = 1").where(drawn), "doc_id")
    p = _features_of(trusted)
    u = _features_of(unlabelled.where(hashed_share(unlabelled, sample_rows)))
    return fit(p, u, min(good / total, 0.99)) if len(p) and len(u) else np.zeros(SHAPES + MEASURES + 1)


def _features_of(rows: DataFrame) -> np.ndarray:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([features(t or "").tobytes() for t in batch.column(0).to_pylist()], pa.binary())], names=["features"])

    found: pd.DataFrame = rows.select("text").mapInArrow(measure, "features binary").toPandas()  # a bounded sample
    return np.frombuffer(b"".join(map(bytes, found["features"])), np.float32).reshape(len(found), SHAPES + MEASURES)


def _scorer(weights: np.ndarray, whole_rows: bool):
    """A function that scores batches: ``doc_id`` with the score, or all columns with it."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            seen = np.array([features(t or "") for t in texts]).reshape(len(texts), SHAPES + MEASURES)
            scores = pa.array(1 / (1 + np.exp(-np.clip(seen @ weights[:-1] + weights[-1], -50, 50))), pa.float64())
            columns = batch.columns if whole_rows else [batch.column(0)]
            yield pa.RecordBatch.from_arrays([*columns, scores], names=[*batch.schema.names[:len(columns)], "score"])

    return score


def keep_good(docs: DataFrame, weights: np.ndarray, least_score: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores at least ``least_score``."""
    name = "_quality_score"
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"{name} double"])
    return docs.mapInArrow(_scorer(weights, True), schema).where(F.col(name) >= least_score).drop(name)
