"""Toxicity from a lexicon that is matched with misspellings and read in context.

The lexicon is learned: word beginnings that occur almost only in documents labelled toxic. Its trie
is intersected with Levenshtein automata, so a word is compared with all terms at once. Each hit
counts in full where it addresses someone and less where the words around it quote or report it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secmdm.llm.memo import Memo
from secmdm.llm.samples import hashed_share, without_copies
from secmdm.llm.shingles import plain_word
from secmdm.llm.storage import prepare_text_session, stored

#: Words around a hit that report it, and words that address it to someone.
REPORTING = frozenset("said says called calling wrote word words term quote quoted insult slur".split())
ADDRESSING = frozenset("you your youre yourself".split())
QUOTES = frozenset("\"“”„«»‘‹›")

#: Words before and after a hit that make up its context.
WINDOW = 6


@dataclass(frozen=True)
class Term:
    """A word beginning, the edits within which it still counts, and the share of toxic documents
    among those that have it exactly, or misspelled."""

    text: str
    edits: int
    exact: float
    misspelled: float


class Lexicon:
    """Levenshtein automata for all terms, intersected with the trie of the terms.

    A state is a set of (trie node, edits so far); a character leads to the nodes reached by a match,
    a substitution, an extra character or, without a character, a missing one. States and transitions
    are made when a word first needs them. A term is found as soon as a word's beginning spells it.
    """

    def __init__(self, terms: list[Term], states: int = 200_000):
        self.terms = terms
        self.states = states
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int | None] = [None]
        self.allowed = [0]  # the most edits that any term below a node admits
        for number, term in enumerate(terms):
            node = 0
            self.allowed[0] = max(self.allowed[0], term.edits)
            for char in term.text:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                    self.allowed.append(0)
                node = self.children[node][char]
                self.allowed[node] = max(self.allowed[node], term.edits)
            self.ends[node] = number
        self.find = Memo(self._find)
        self._reset()

    def _reset(self) -> None:
        self.numbers: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.found: list[tuple[tuple[int, int], ...]] = []
        self.steps: list[dict[str, int]] = []
        self._state({(0, 0)})

    def _state(self, pairs: set[tuple[int, int]]) -> int:
        """The number of a state, with the nodes added that missing characters lead to."""
        edits: dict[int, int] = {}
        todo = sorted(pairs, key=lambda p: p[1])
        while todo:
            node, e = todo.pop()
            if e > self.allowed[node] or edits.get(node, e + 1) <= e:
                continue
            edits[node] = e
            todo += [(child, e + 1) for child in self.children[node].values()]
        key = frozenset(edits.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.sets)
            self.sets.append(key)
            ends = ((self.ends[node], e) for node, e in key if self.ends[node] is not None)
            self.found.append(tuple((t, e) for t, e in ends if e <= self.terms[t].edits))
            self.steps.append({})
        return self.numbers[key]

    def _step(self, state: int, char: str) -> int:
        pairs = set()
        for node, e in self.sets[state]:
            pairs.add((node, e + 1))
            pairs |= {(child, e + (c != char)) for c, child in self.children[node].items()}
        return self._state(pairs)

    def _find(self, word: str) -> tuple[int, int] | bool:
        """The term that a word begins with and the edits this takes, the fewest; else False."""
        if len(self.sets) > self.states:
            self._reset()
        best: tuple[int, int] | None = None
        state = 0
        for char in plain_word(word):
            step = self.steps[state].get(char)
            if step is None:
                step = self.steps[state][char] = self._step(state, char)
            state = step
            if not self.sets[state]:
                break
            for term, edits in self.found[state]:
                if best is None or (edits, term) < (best[1], best[0]):
                    best = term, edits
        return best or False

    def score(self, text: str, base: float) -> float:
        """The probability that a text is toxic; ``base`` is that of a text without any hit."""
        words = text.split()
        clean = 1 - base
        for at, hit in enumerate(map(self.find.__getitem__, words)):
            if hit:
                term = self.terms[hit[0]]
                clean *= 1 - (term.misspelled if hit[1] else term.exact) * abuse(words, at)
        return 1 - clean


def abuse(words: list[str], at: int) -> float:
    """How much of a hit is abuse rather than quotation, from 0.2 to 1, by the words around it."""
    before, after = words[max(at - WINDOW, 0):at], words[at + 1:at + 1 + WINDOW]
    around = {plain_word(w) for w in before + after}
    if around & ADDRESSING:
        return 1.0
    opened = any(w[0] in QUOTES for w in before + [words[at]])
    closed = any(QUOTES & {*w[-2:]} for w in [words[at]] + after)
    return (0.5 if opened and closed else 1.0) * (0.4 if around & REPORTING else 1.0)


def learn_terms(labelled: DataFrame, lengths: range = range(4, 11), least_share: float = 0.65) -> list[Term]:
    """Word beginnings that tell toxic documents, from rows with ``text`` and ``toxic``.

    The share of toxic documents is shrunk towards that of all documents as by three more rows, so
    that rare words need several toxic documents and no clean one. A beginning must occur in one of
    a hundred toxic documents, and in four at least.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = Counter(), Counter()
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = {plain_word(w) for w in text.split()}
                seen[toxic].update({w[:n] for w in words for n in lengths if len(w) >= n})
            starts = [*seen[1]] + [s for s in seen[0] if s not in seen[1]]
            yield pa.RecordBatch.from_pydict({"start": starts, "toxic": [seen[1][s] for s in starts], "clean": [seen[0][s] for s in starts]})

    totals = dict(labelled.groupBy("toxic").count().collect())
    share = totals.get(1, 0) / max(sum(totals.values()), 1)
    counts = labelled.select("text", "toxic").mapInArrow(count, "start string, toxic long, clean long").groupBy("start").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    shrunk = (F.col("toxic") + 3 * share) / (F.col("toxic") + F.col("clean") + 3)
    least = max(4, totals.get(1, 0) / 100)
    telling = {r["start"]: (r["toxic"], r["share"]) for r in counts.where(F.col("toxic") >= least).withColumn("share", shrunk).where(F.col("share") >= least_share).collect()}

    terms = {}
    for start in sorted(telling, key=len):
        if any(start[:n] in telling for n in lengths if n < len(start)):
            continue
        longest = max((s for s in telling if s.startswith(start) and telling[s][0] >= 0.9 * telling[start][0]), key=lambda s: (len(s), s))
        edits = 0 if len(longest) < 5 else 1 if len(longest) < 9 else 2
        terms[longest] = Term(longest, edits, telling[start][1], telling[start][1])
    return [terms[t] for t in sorted(terms)]


def check_misspellings(labelled: DataFrame, terms: list[Term]) -> tuple[list[Term], float]:
    """The terms with what their misspellings are worth, and the share of toxic documents without a hit.

    Misspellings of a term that turn up mostly in clean documents stop counting. Those never seen
    are worth four fifths of the term itself.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        seen: Counter = Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                hits = {h for h in map(lexicon.find.__getitem__, text.split()) if h}
                exact = any(not edits for _, edits in hits)
                seen.update({(term, toxic) for term, edits in hits if edits and not exact} if hits else {(-1, toxic)})
        if seen:
            yield pa.RecordBatch.from_pydict({"term": [k[0] for k in seen], "toxic": [k[1] for k in seen], "documents": [*seen.values()]})

    rows = labelled.select("text", "toxic").mapInArrow(count, "term long, toxic long, documents long").groupBy("term", "toxic").agg(F.sum("documents")).collect()
    seen = {(r[0], r[1]): r[2] for r in rows}
    checked = []
    for number, term in enumerate(terms):
        toxic, clean = seen.get((number, 1), 0), seen.get((number, 0), 0)
        worth = 0.8 * term.exact * (toxic + 1) / (toxic + clean + 1)
        checked.append(Term(term.text, term.edits if worth >= 0.4 else 0, term.exact, worth))
    return checked, (seen.get((-1, 1), 0) + 0.5) / (seen.get((-1, 1), 0) + seen.get((-1, 0), 0) + 10)


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 8_000) -> DataFrame:
    """``doc_id, score`` of every whole text of ``docs``: the probability that it is toxic.

    Learns from about ``sample_rows`` of the rows of ``labels`` (``doc_id``, ``toxic``) whose label is
    not null, drawn by the hash of their id. Null texts count as empty, and empty texts get the
    score of texts without a hit. Repeated rows each give a row; other columns are ignored.
    """
    prepare_text_session(docs.sparkSession)
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = hashed_share(known, sample_rows)
    sample = docs.where(drawn).where("text is not null").select("doc_id", "text").join(known.where(drawn), "doc_id")
    labelled = stored(without_copies(sample.select("text", "toxic")), "toxicity-sample")
    terms, base = check_misspellings(labelled, learn_terms(labelled))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            scores = [lexicon.score(text or "", base) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
