"""Token counts of a byte-level byte-pair vocabulary, without producing token ids.

A text's count is its number of bytes less the number of merges. Merges never cross the pieces
that the vocabulary's split pattern cuts, so each distinct piece is merged once per worker.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secmdm.llm.memo import Memo

#: The split pattern of byte-level vocabularies.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code points from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return {b: chr(b if b in shown else next(hidden)) for b in range(256)}


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many merges byte-pair encoding makes in one piece.

    The symbols form a linked list and a heap holds its adjacent pairs by rank and position. The
    lowest is popped and merged until no ranked pair is left; entries whose symbols have changed
    since they were pushed are skipped.
    """
    n = len(symbols)
    heap = [(r, i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if (r := ranks.get(p)) is not None]
    if not heap:
        return 0
    heapq.heapify(heap)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    merges = 0
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= n or symbols[i] != pair[0] or symbols[j] != pair[1]:
            continue
        merges += 1
        symbols[i] = pair[0] + pair[1]
        symbols[j] = ""
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := ranks.get(p := (symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (r, i, p))
        h = before[i]
        if h >= 0 and (r := ranks.get(p := (symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (r, h, p))
    return merges


class TokenCounter:
    """Counts the tokens of whole texts for one vocabulary file's content."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.split_special = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        self.symbols = byte_symbols()
        self.pieces = Memo(self._piece)
        self.words = Memo(self._word, partner=self.pieces)

    def _piece(self, piece: str) -> int:
        raw = piece.encode("utf-8")
        return len(raw) - count_merges([self.symbols[b] for b in raw], self.ranks)

    def _word(self, word: str) -> int:
        """Tokens of a text between two single spaces, with the space before it."""
        return self._pieces(" " + word)

    def _pieces(self, text: str) -> int:
        return sum(map(self.pieces.__getitem__, PIECES.findall(text)))

    def count(self, text: str) -> int:
        """Tokens of a text; a special token's own text counts as that one token."""
        if any(s in text for s in self.special):
            return sum(map(self._plain, self.split_special.split(text))) + len(self.split_special.findall(text))
        return self._plain(text)

    def _plain(self, text: str) -> int:
        if "  " in text or text[:1] == " " or text[-1:] in (" ", ""):
            return self._pieces(text)  # runs of spaces make pieces of their own
        first, _, rest = text.partition(" ")
        total = self._pieces(first)
        return total + sum(map(self.words.take_over().__getitem__, rest.split(" "))) if rest else total


@lru_cache(maxsize=1)
def counter_for(vocabulary: str) -> TokenCounter:
    """One counter per worker process, kept between tasks."""
    return TokenCounter(vocabulary)


def count_tokens(spark: SparkSession, docs: DataFrame, vocabulary_path: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``docs``, whole texts.

    ``vocabulary_path`` names a byte-level vocabulary in the tokenizers library's JSON format and
    is read on the driver; the file has a fixed size and is broadcast. Null texts count as empty:
    0 bytes and 0 tokens. Repeated rows each give a row. Other columns of ``docs`` are ignored.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_for(shared.value)
        for batch in batches:
            tokens = [counter.count(text) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
