"""Exact and near duplicates, leaks and shingles against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from secmdm.llm import decontaminate, near_duplicates
from secmdm.llm.exact_dedup import find_copies
from secmdm.llm.shingles import shingle_set
from secmdm.llm.storage import ROW_KEY, keep_decided, number_rows, stored

SCHEMA = "doc_id long, text string, blocks string, name int, row int"


def documents(spark, texts):
    """Documents with other columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in texts], SCHEMA)


def words(random, n):
    return [f"w{i}" for i in random.integers(0, 5000, n)]


@pytest.mark.parametrize("block", [3, 4096])
def test_exact_copies(spark, block):
    texts = [(1, "abcabcabc"), (2, "abcabcabc"), (3, "abcabcab"), (4, ""), (5, None), (6, "é" * 9), (7, "abcabcabc "), (8, "é" * 9), (9, "x" * 9000), (10, "x" * 9001)]
    got = {r["doc_id"]: r for r in find_copies(documents(spark, texts), block).collect()}
    counts = Counter(t or "" for _, t in texts)
    for i, text in texts:
        same = max(j for j, t in texts if (t or "") == (text or ""))
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (same, counts[text or ""], i == same)
        assert got[i]["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_repeated_and_missing_ids_keep_one_row(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, "c")])
    found = find_copies(docs)
    assert sorted(r["kept"] for r in found.collect()) == [False, False, True, True, True]
    numbered = number_rows(stored(docs, "documents"))
    kept = keep_decided(numbered, find_copies(numbered, row_key=ROW_KEY))
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == {1: 1, None: 1, 2: 1}


def test_stages_drop_single_rows_where_ids_are_missing_or_repeated(spark, tmp_path):
    random = np.random.default_rng(9)
    a, b, c, d, item = (" ".join(words(random, 40)) for _ in range(5))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, a), (None, a), (None, b), (3, a), (3, c), (None, a + " more"), (None, item), (4, item + " more"), (4, d)]
    left = [[(None, a + " more"), (None, b), (None, item), (3, a), (3, c), (4, d), (4, item + " more")],
            [(None, b), (3, a), (3, c), (4, d), (4, item + " more")],
            [(None, b), (3, a), (3, c), (4, d)]]
    docs = stored(documents(spark, rows).repartition(3), "documents")
    for stage, expected in zip((corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.drop_benchmark_leaks), left):
        columns = docs.columns
        docs = stored(stage(spark, docs, str(tmp_path)), "documents")
        assert docs.columns == columns
        assert Counter((r["doc_id"], r["text"]) for r in docs.collect()) == Counter(expected)


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert find_copies(docs).count() == 0
    assert near_duplicates.find_near_duplicates(docs).count() == 0
    assert decontaminate.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_a_large_group_of_near_copies_loses_no_link(spark):
    random = np.random.default_rng(12)
    base = words(random, 120)
    texts = []
    for i in range(150):
        copy = list(base)
        for at in random.integers(0, len(copy), i % 3):
            copy[at] = f"edit{i}"
        texts.append((i, " ".join(copy)))
    rule = near_duplicates.Similarity(block=20)
    got = {r["doc_id"]: r for r in near_duplicates.find_near_duplicates(documents(spark, texts), rule).collect()}
    sets = [set(shingle_set(t).tolist()) for _, t in texts]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    assert min(links) > 0 and [got[i]["n_links"] for i in range(150)] == links
    assert {r["class_id"] for r in got.values()} == {0} and sum(r["kept"] for r in got.values()) == 1


def test_near_duplicates_match_brute_force(spark):
    random = np.random.default_rng(5)
    texts, n = [(0, ""), (1, None), (2, "two words"), (3, "Two, words!"), (4, "...")], 5
    for _ in range(12):
        base = words(random, int(random.integers(30, 400)))
        for edits in (0, 0, 1, 2, 4, 8):
            copy = list(base)
            for at in random.integers(0, len(copy), edits):
                copy[at] = "edited"
            texts.append((n, " ".join(copy)))
            n += 1
    rule = near_duplicates.Similarity(block=4)  # small blocks, so that buckets are cut
    got = {r["doc_id"]: r for r in near_duplicates.find_near_duplicates(documents(spark, texts), rule).collect()}
    sets = {i: set(shingle_set(t or "").tolist()) for i, t in texts}
    near = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    for i in sets:
        reached, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - reached
            reached |= new
            todo += new
        assert got[i]["n_links"] == len(near[i])
        assert got[i]["class_id"] == min(reached) and got[i]["kept"] == (i == min(reached))


def test_pruning_threshold_keeps_what_can_still_reach_the_similarity():
    assert near_duplicates.least_matches(32, 0.8, 1e-5) < 0.8 * 32
    assert near_duplicates.least_matches(96, 0.8, 1e-5) > near_duplicates.least_matches(32, 0.8, 1e-5)


def test_alignment_scores():
    item = np.arange(1, 21, dtype=np.uint64)
    assert decontaminate.align(item, np.concatenate([[99], item, [98]]).astype(np.uint64)) == 1.0
    edited = item.copy()
    edited[[5, 12]] = 77
    assert decontaminate.align(item, edited) == pytest.approx((18 * 2 - 2) / 40)
    assert decontaminate.align(item, np.delete(item, 7)) == pytest.approx((19 * 2 - 1) / 40)
    assert decontaminate.align(item, np.array([500], np.uint64)) == 0


def test_leaks_are_found_copied_and_edited(spark):
    random = np.random.default_rng(6)
    items = [(i, " ".join(words(random, 30))) for i in range(5)] + [(5, None), (6, "")]
    filler = lambda n: " ".join(words(random, n))
    edited = items[1][1].split()
    edited[3] = edited[17] = "other"
    half = " ".join(items[2][1].split()[:8])
    texts = [(0, f"{filler(200)} {items[0][1].upper()}. {filler(90)}"), (1, f"{filler(50)} {' '.join(edited)}"), (2, f"{half} {filler(40)}"),
             (3, filler(500)), (4, None), (5, ""), (6, items[0][1] + " " + filler(300) + " " + items[3][1])]
    bench = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, region int")
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in decontaminate.find_leaks(documents(spark, texts), bench).collect()}
    assert set(got) == {(0, 0), (1, 1), (6, 0), (6, 3)}
    assert got[0, 0] == 1.0 and got[1, 1] == pytest.approx((28 * 2 - 2) / 60)


def test_edited_copies_are_found_beside_an_exact_one(spark):
    random = np.random.default_rng(8)
    item = words(random, 30)
    edited = [w if i not in (5, 15, 25) else "other" for i, w in enumerate(item)]
    texts = [(i, " ".join([*words(random, 60), *(edited if i else item)])) for i in range(13)]
    found = decontaminate.find_leaks(documents(spark, texts), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    got = {r["doc_id"]: r["score"] for r in found.collect()}
    assert got == {i: pytest.approx((27 * 2 - 3) / 60) if i else 1.0 for i in range(13)}


def test_edited_items_are_found_as_often_as_by_aligning_everything(spark):
    """Items with up to a third of their words changed, deleted or joined by others, beside texts that share common phrases."""
    random = np.random.default_rng(21)
    common = words(random, 12)
    items = [" ".join([*common[:4], *words(random, int(random.integers(12, 60)))]).split() for _ in range(12)]
    texts = []
    for i in range(120):
        item = list(items[i % 12])
        kind, share = i % 4, random.uniform(0, 0.34)
        for at in sorted(random.choice(len(item), int(share * len(item)), replace=False), reverse=True):
            item[at:at + 1] = [["other"], [], [item[at], "more"], ["other"]][kind]
        if i >= 100:
            item = common
        texts.append((i, " ".join([*words(random, 50), *item, *words(random, 50)])))
    fifth = [w if i % 5 else "other" for i, w in enumerate(items[0])]
    texts.append((120, " ".join(fifth)))
    bench = [(i // 2 if i < 4 else None if i == 4 else i, " ".join(item)) for i, item in enumerate(items)]  # two pairs share an id, one item has none
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in decontaminate.find_leaks(documents(spark, texts), spark.createDataFrame(bench, "item_id long, text string")).collect()}
    expected = {}
    for doc, text in texts:
        for item_id, item in bench:
            score = decontaminate.align(decontaminate._words(item), decontaminate._words(text))
            if score >= 0.5:
                expected[doc, item_id] = max(score, expected.get((doc, item_id), 0))
    assert got.items() <= expected.items() and (120, 0) in got and any(i is None for _, i in got)
    assert len(got) >= 0.98 * len(expected) and len(expected) > 90
