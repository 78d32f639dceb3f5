"""Toxicity, language and quality models on held-out rows; their parts on made-up rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from secmdm.llm import jobs, language_id, quality_classifier, toxicity


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def labels_of(spark, folder, name, table="labels"):
    return dict(spark.read.parquet(f"{folder}/{table}.parquet").select("doc_id", name).where(f"{name} is not null").collect())


def test_misspelled_terms_are_found_and_quotes_count_less():
    lexicon = toxicity.Lexicon([toxicity.Term("blockhead", 2, 0.9, 0.7), toxicity.Term("lout", 0, 0.9, 0.7)])
    found = {w: lexicon.find[w] for w in ("Blockhead!", "blockheads", "blokhead", "bl0ckhaed", "block", "lout", "loud", "")}
    assert found["Blockhead!"] == found["blockheads"] == (0, 0)
    assert found["blokhead"] == (0, 1) and found["lout"] == (1, 0)
    assert not found["block"] and not found["loud"] and not found[""]
    abuse = lexicon.score("you are a blockhead", 0.01)
    quoted = lexicon.score('the critic wrote "a blockhead" about it', 0.01)
    assert abuse > 0.85 > 0.5 > quoted > lexicon.score("all is well", 0.01) == pytest.approx(0.01)


@pytest.mark.parametrize("word", ["kitten", "kiten", "sitting", "kitttens", "mitten", "k", ""])
def test_automaton_agrees_with_edit_distance(word):
    term = "kitten"
    rows = [list(range(len(term) + 1))]
    for i, char in enumerate(word, 1):
        rows.append([i])
        for j, other in enumerate(term, 1):
            rows[i].append(min(rows[i - 1][j] + 1, rows[i][j - 1] + 1, rows[i - 1][j - 1] + (char != other)))
    least = min(row[-1] for row in rows)  # over all beginnings of the word
    hit = toxicity.Lexicon([toxicity.Term(term, 2, 1, 1)]).find[word]
    assert hit == ((0, least) if least <= 2 and word else False)


def test_toxicity_on_held_out_documents(spark, folder):
    truth = labels_of(spark, folder, "toxic")
    rows = [r for r in jobs.toxicity_scores(spark, folder).collect() if r["held_out"] and r["doc_id"] in truth]
    assert all(0 <= r["score"] <= 1 for r in rows)
    flagged = [truth[r["doc_id"]] for r in rows if r["predicted"]]
    assert np.mean(flagged) >= 0.9 and sum(flagged) >= 0.5 * sum(truth[r["doc_id"]] for r in rows)


def test_quality_on_held_out_documents(spark, folder):
    truth = labels_of(spark, folder, "quality")
    rows = [r for r in jobs.quality_scores(spark, folder).collect() if r["held_out"] and r["doc_id"] in truth]
    assert np.mean([r["predicted"] == truth[r["doc_id"]] for r in rows]) >= 0.95


def test_languages_on_held_out_documents(spark, folder):
    truth = labels_of(spark, folder, "lang", "documents")
    rows = [r for r in jobs.document_languages(spark, folder).collect() if r["held_out"]]
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in rows]) >= 0.97


def test_pooling_is_the_mean_over_the_positions_of_words_with_letters():
    network = language_id.Network(["a", "b", "c"])
    texts = ["one two 22 !!! two", "x" * 60 + " é日本語" * 9, "12 %", "", "z"]
    for got, text in zip(language_id.Labeller(network, words=12).pool(texts), texts):
        places = []
        for raw in (word.encode() for word in text.split() if any(map(str.isalpha, word))):
            for k in range(0, len(raw), language_id.WORD_BYTES):
                part = raw[k:k + language_id.WORD_BYTES]
                places += [*network.label(*language_id.pad([part]))[0]]
        assert got == pytest.approx(np.mean(places, axis=0) if places else np.zeros(3), abs=1e-5)


def test_sentences_without_spaces_are_learned_beyond_their_beginning(spark):
    random = np.random.default_rng(4)
    rows = [(i, "の" * 24 + "".join(random.choice([*("かきくけこ", "さしすせそ")[i % 2]], 200)), "xy"[i % 2]) for i in range(40)]  # made up
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify_languages(docs.where("doc_id < 10"), docs.where("doc_id >= 10")).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: "xy"[i % 2] for i in range(10)}


def test_backpropagation_matches_numeric_slopes():
    random = np.random.default_rng(0)
    layer = language_id.Direction(4, random)
    layer.byte, layer.state = layer.byte.astype(np.float64), layer.state.astype(np.float64)
    rows, want = random.integers(97, 101, (3, 5)), random.normal(size=(3, 5, 4))
    trace: list = []
    layer.run(rows, trace)
    by_byte, by_state = layer.learn(rows, trace, want)
    for weights, slopes, at in ((layer.byte, by_byte, (98, 2)), (layer.byte, by_byte, (99, 9)), (layer.state, by_state, (1, 6)), (layer.state, by_state, (2, 11))):
        kept, step = weights[at], 1e-2
        weights[at] = kept + step
        up = (layer.run(rows).astype(np.float64) * want).sum()
        weights[at] = kept - step
        down = (layer.run(rows).astype(np.float64) * want).sum()
        weights[at] = kept
        assert slopes[at] == pytest.approx((up - down) / (2 * step), rel=0.02, abs=1e-3)


def test_models_take_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, 1), (2, "", "en", 1), (3, "123 ...", "en", 1), (4, "plain words here", "en", 1), (4, "plain words here", "en", 1), (None, "x", None, 1)],
                                 "doc_id long, text string, lang string, score int")
    labels = spark.createDataFrame([(4, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int")
    languages = [(r["doc_id"], r["lang_pred"]) for r in language_id.identify_languages(docs, docs).collect()]
    assert sorted(languages, key=str) == sorted([(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (None, "en")], key=str)
    assert toxicity.score_toxicity(docs, labels).count() == quality_classifier.score_quality(docs, labels, docs).count() == 6
    none = docs.where("false")
    assert language_id.identify_languages(none, none).count() == toxicity.score_toxicity(none, labels.where("false")).count() == 0
    assert quality_classifier.score_quality(none, labels.where("false"), none).count() == 0
