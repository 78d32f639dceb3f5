"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a word in both directions and gives each byte position
probabilities for the languages; a document pools those of all its positions. State starts afresh at
each word, so languages that alternate in a document do not blur, and a word's sum is worked out once
per worker.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secmdm.llm.samples import hashed_share
from secmdm.llm.storage import prepare_text_session

#: Longer words are read in stretches of so many bytes.
WORD_BYTES = 24


def stretches(word: str) -> list[bytes]:
    """The bytes of a word as the network reads them; none if the word has no letter."""
    raw = word.encode("utf-8") if any(map(str.isalpha, word)) else b""
    return [raw[k:k + WORD_BYTES] for k in range(0, len(raw), WORD_BYTES)]


def pad(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of words as a matrix of equal rows, and their lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    width = int(lengths.max())
    return np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width), lengths


def backwards(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each row's first ``lengths`` entries in reverse; doing it twice gives them back."""
    at = lengths[:, None] - 1 - np.arange(rows.shape[1])
    return np.take_along_axis(rows, np.where(at < 0, np.arange(rows.shape[1]), at).reshape(at.shape + (1,) * (rows.ndim - 2)), axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Direction:
    """A gated recurrent layer: update gate, reset gate and candidate from the byte and the last state."""

    def __init__(self, size: int, random: np.random.Generator):
        self.size = size
        self.byte = random.normal(0, 0.3, (256, 3 * size)).astype(np.float32)
        self.state = (random.normal(0, 1, (size, 3 * size)) / np.sqrt(size)).astype(np.float32)

    def run(self, rows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The states after each byte, (words, positions, size); ``trace`` collects what ``learn`` needs."""
        n, h = self.size, np.zeros((len(rows), self.size), np.float32)
        out = np.empty((*rows.shape, n), np.float32)
        for t in range(rows.shape[1]):
            x, s = self.byte[rows[:, t]], h @ self.state
            gates = _sigmoid(x[:, :2 * n] + s[:, :2 * n])
            update, reset = gates[:, :n], gates[:, n:]
            candidate = np.tanh(x[:, 2 * n:] + reset * s[:, 2 * n:])
            if trace is not None:
                trace.append((h, update, reset, candidate, s[:, 2 * n:]))
            h = candidate + update * (h - candidate)
            out[:, t] = h
        return out

    def learn(self, rows: np.ndarray, trace: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time: the slopes of both weight arrays from those of the states."""
        by_byte, by_state = np.zeros_like(self.byte), np.zeros_like(self.state)
        later = np.zeros((len(rows), self.size), np.float32)
        for t in reversed(range(rows.shape[1])):
            h, update, reset, candidate, inner = trace[t]
            d = slopes[:, t] + later
            d_candidate = d * (1 - update) * (1 - candidate ** 2)
            d_update = d * (h - candidate) * update * (1 - update)
            d_reset = d_candidate * inner * reset * (1 - reset)
            d_byte = np.concatenate([d_update, d_reset, d_candidate], axis=1)
            d_state = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            by_byte += (np.arange(256)[:, None] == rows[:, t]).astype(np.float32) @ d_byte
            by_state += h.T @ d_state
            later = d * update + d_state @ self.state.T
        return by_byte, by_state


class Network:
    """Two directions and a linear layer that labels every position with a language."""

    def __init__(self, languages: list[str], size: int = 24, seed: int = 1):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.ahead, self.back = Direction(size, random), Direction(size, random)
        self.out = (random.normal(0, 1, (2 * size + 1, len(languages))) / np.sqrt(2 * size)).astype(np.float32)

    def _probabilities(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        n = self.ahead.size
        scores = ahead @ self.out[:n] + back @ self.out[n:-1] + self.out[-1]
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)

    def label(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The probabilities of the languages at every position, (words, positions, languages)."""
        return self._probabilities(self.ahead.run(rows), backwards(self.back.run(backwards(rows, lengths)), lengths))

    def train(self, words: list[bytes], language: np.ndarray, rounds: int = 500, batch: int = 512, rate: float = 0.01, seed: int = 2) -> None:
        """Fits the network to words and the numbers of their languages, with Adam on the cross-entropy."""
        random = np.random.default_rng(seed)
        weights = [self.ahead.byte, self.ahead.state, self.back.byte, self.back.state, self.out]
        mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for turn in range(1, rounds + 1):
            chosen = random.integers(0, len(words), batch)
            rows, lengths = pad([words[i] for i in chosen])
            turned = backwards(rows, lengths)
            trace_a, trace_b = [], []
            a, b = self.ahead.run(rows, trace_a), backwards(self.back.run(turned, trace_b), lengths)
            d = self._probabilities(a, b)
            d[np.arange(batch), :, language[chosen]] -= 1
            d *= (np.arange(rows.shape[1]) < lengths[:, None])[..., None] / lengths.sum()
            n = self.ahead.size
            flat = d.reshape(-1, d.shape[-1])
            d_out = np.vstack([a.reshape(-1, n).T @ flat, b.reshape(-1, n).T @ flat, flat.sum(axis=0)])
            slopes = [*self.ahead.learn(rows, trace_a, d @ self.out[:n].T), *self.back.learn(turned, trace_b, backwards(d @ self.out[n:-1].T, lengths)), d_out]
            step = rate * min(1.0, 2 * (1 - turn / (rounds + 1)))
            for w, s, m, q in zip(weights, slopes, mean, square):
                m += 0.1 * (s - m)
                q += 0.001 * (s ** 2 - q)
                w -= step * (m / (1 - 0.9 ** turn)) / (np.sqrt(q / (1 - 0.999 ** turn)) + 1e-8)


class Labeller:
    """Pools a network's position probabilities over documents, remembering each word's sum."""

    def __init__(self, network: Network, words: int = 400_000):
        self.network = network
        self.most = words
        self.numbers: dict[str, int] = {}
        self.sums = np.zeros((words, len(network.languages) + 1), np.float32)  # the last column counts positions

    def _learn(self, words: list[str]) -> None:
        if len(self.numbers) + len(words) > self.most:
            self.numbers.clear()
        first = len(self.numbers)
        parts = [(i, stretch) for i, word in enumerate(words) for stretch in stretches(word)]
        parts.sort(key=lambda p: len(p[1]))
        self.sums[first:first + len(words)] = 0
        for k in range(0, len(parts), 2048):
            owner, pieces = zip(*parts[k:k + 2048])
            rows, lengths = pad(list(pieces))
            here = np.arange(rows.shape[1]) < lengths[:, None]
            pooled = (self.network.label(rows, lengths) * here[..., None]).sum(axis=1)
            np.add.at(self.sums, np.array(owner) + first, np.hstack([pooled, lengths[:, None]]).astype(np.float32))
        self.numbers.update(zip(words, range(first, first + len(words))))

    def pool(self, texts: list[str]) -> np.ndarray:
        """Mean probabilities of the languages over the positions of each text's words with letters.

        A text without a letter gets zeros.
        """
        pooled = np.zeros((len(texts), self.sums.shape[1]))
        cut = [(i, words[k:k + self.most // 4]) for i, words in enumerate(map(str.split, texts)) for k in range(0, len(words), self.most // 4)]
        while cut:
            size, take = 0, 0
            while take < len(cut) and (take == 0 or size + len(cut[take][1]) <= self.most // 4):
                size += len(cut[take][1])
                take += 1
            now, cut = cut[:take], cut[take:]
            new = {w for _, words in now for w in words if w not in self.numbers}
            if len(self.numbers) + len(new) > self.most:
                new = {w for _, words in now for w in words}
            if new:
                self._learn(sorted(new))
            for i, words in now:
                rows = self.sums[np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))]
                pooled[i] += rows.sum(axis=0, dtype=np.float64)
        return pooled[:, :-1] / np.maximum(pooled[:, -1:], 1)


def learn_languages(labelled: DataFrame, sample_rows: int = 4_000, words_each: int = 40_000) -> Network | None:
    """A network trained on about ``sample_rows`` of the rows (``doc_id``, ``text``, ``lang``), none without rows.

    500 words are drawn from all over each text, and ``words_each`` of those for each language. Longer words,
    such as sentences without spaces, are cut into pieces first, so what is collected is bounded by the sample.
    """
    known = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    pieces = F.regexp_extract_all("text", F.lit(rf"(\S{{1,{WORD_BYTES}}})"), F.lit(1))
    drawn = F.slice(F.shuffle(pieces, 11), 1, 500)
    sample = known.where(hashed_share(known, sample_rows)).select("lang", F.concat_ws(" ", drawn).alias("text")).toPandas()
    words: dict[str, Counter] = {}
    for lang, text in zip(sample["lang"], sample["text"]):
        words.setdefault(lang, Counter()).update(stretch for word in text.split() for stretch in stretches(word))
    words = {lang: count for lang, count in sorted(words.items()) if count}
    if not words:
        return None
    random = np.random.default_rng(3)
    inputs, targets = [], []
    for number, count in enumerate(words.values()):
        shares = np.array([*count.values()]) ** 0.75
        drawn = random.choice(np.array([*count], object), words_each, p=shares / shares.sum())
        inputs += [*drawn]
        targets += [number] * words_each
    network = Network([*words])
    network.train(inputs, np.array(targets))
    return network


def identify_languages(docs: DataFrame, labelled: DataFrame, sample_rows: int = 4_000) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text of ``docs``.

    ``lang_pred`` is a value of ``lang`` in ``labelled``; ``und`` with score 0 if the text is null or
    has no letter, or if there was nothing to learn from. ``score`` is the pooled probability. Equal
    probabilities go to the first language in alphabetical order. Repeated rows each give a row; other
    columns are ignored.
    """
    prepare_text_session(docs.sparkSession)
    network = learn_languages(labelled, sample_rows)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(network) if network else None
        for batch in batches:
            texts = batch.column(1).to_pylist()
            lettered = [bool(t) and any(map(str.isalpha, t)) for t in texts]
            if labeller:
                pooled = labeller.pool([t if ok else "" for t, ok in zip(texts, lettered)])
                best, scores = pooled.argmax(axis=1), np.clip(pooled.max(axis=1), 0, 1)
                names = [network.languages[b] if ok else "und" for b, ok in zip(best, lettered)]
            else:
                names, scores = ["und"] * len(texts), np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")
