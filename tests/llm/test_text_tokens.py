"""Token counts, token files, packing and web archives against the libraries and round trips."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from secmdm.llm import packing, token_counts, token_files, warc
from secmdm.llm.storage import stored
from secmdm.llm.token_ids import TokenEncoder

#: Made-up texts with odd white space, signs, scripts and special tokens.
TEXTS = ["", None, " ", "  two  spaces ", "a\n\n b\n", "It's DON'T we'll", "<|endoftext|>x <|endoftext|>", "naïve Ünïcode é ́x ΑΣ", "日本語 テキスト 🙂🙂",
         "a\x1cb\x1d c", "tab\tand\r\nline", "x" * 3000, "12345 67,890.12", "word " * 5000]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture
def docs(spark):
    rows = [(i, t, "x", 7) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(3)


def test_counts_are_those_of_the_library(spark, docs):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    got = [tuple(r) for r in token_counts.count_tokens(spark, docs, vocabulary("byte_bpe_50k.json")).collect()]
    want = [(r["doc_id"], len((r["text"] or "").encode()), len(library.encode(r["text"] or "", add_special_tokens=False).ids)) for r in docs.collect()]
    assert sorted(got) == sorted((*w, w[2] > 1024) for w in want)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_round_trip(spark, docs, tmp_path, name):
    library = Tokenizer.from_file(vocabulary(name))
    folder = str(tmp_path / name)
    token_files.write_token_files(spark, docs, vocabulary(name), folder, end_id=1)
    got = sorted((r["start"], r["doc_id"], r["n_tokens"], bytes(r["ids"])) for r in token_files.read_token_files(spark, folder).collect())
    start = 0
    for place, row in zip(got, sorted(docs.collect(), key=lambda r: r["doc_id"])):
        ids = [*library.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        assert place == (start, row["doc_id"], len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none = docs.where("doc_id < 0")
    token_files.write_token_files(spark, none, vocabulary("word_bpe_49k.json"), str(tmp_path / "t"))
    assert token_files.read_token_files(spark, str(tmp_path / "t")).count() == 0
    assert packing.pack_documents(spark, none, vocabulary("word_bpe_49k.json")).count() == 0
    captures = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))
    assert warc.read_archives(warc.build_index(captures, str(tmp_path / "w")), str(tmp_path / "w")).count() == 0


def test_packed_pieces_cover_every_document(spark, docs):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    rows = packing.pack_documents(spark, docs, vocabulary("word_bpe_49k.json"), 1, packing.Capacity(tokens=64)).collect()
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in enumerate(TEXTS)}
    assert {(r["doc_id"], r["start"], r["length"], r["ids_crc32"]) for r in rows} == {
        (i, k, len(v[k:k + 64]), zlib.crc32(v[k:k + 64].tobytes())) for i, v in ids.items() for k in range(0, len(v), 64)}
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == np.cumsum([0] + [n for _, n in placed[:-1]]).tolist() and sum(n for _, n in placed) <= 64


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_every_capacity_holds(rule):
    lengths = np.random.default_rng(1).integers(1, 600, 3000)
    place, _ = packing.pack(lengths, packing.Capacity(tokens=1000, documents=4, attention=400_000, rule=rule))
    assert np.bincount(place, lengths).max() <= 1000 and np.bincount(place).max() <= 4 and np.bincount(place, lengths ** 2).max() <= 400_000
    place, _ = packing.pack(lengths, packing.Capacity(tokens=1000, rule=rule))
    assert place.max() + 1 <= lengths.sum() / 1000 * 1.01 + 1


def test_archives_round_trip_and_lookup(spark, tmp_path):
    page = "<p>é\r\n\r\nWARC/1.1</p>"
    rows = [(1, "http://www.b.example.com/x?q=1", page, 0), (2, "https://b.example.com/x?q=1#top", page, 0), (3, None, None, 0), (4, "http://a.example.com", "", 0),
            (5, "http://[bad", "other", 0), (6, "http://a.example.com/ y", page, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, size int").repartition(3)
    folder = str(tmp_path / "archives")
    directory = warc.build_index(warc.write_archives(pages, folder), folder, block_lines=2)
    got = {r["page_id"]: r for r in warc.read_archives(directory, folder).collect()}
    first = {page: 1, "": 3, "other": 5}
    for page_id, _, html, _ in rows:
        html = html or ""
        record = got[page_id]
        revisit = first[html] != page_id
        assert (record["record_type"], record["refers_to"]) == (("revisit", first[html]) if revisit else ("response", None))
        assert record["html"] == (None if revisit else html)
        assert (record["payload_bytes"], record["payload_digest"]) == (len(html.encode()), warc.payload_digest(html.encode()))
    index = warc.CaptureIndex(directory, folder)
    found = index.find("HTTP://b.example.com:80/x?q=1")
    assert [(h["x-page-id"], p.decode()) for h, p in found] == [("1", page), ("2", "")]
    assert index.find("http://nowhere.example.com/") == []


def test_repeated_and_missing_page_ids_give_records_of_their_own(spark, tmp_path):
    rows = [(1, "http://a.example/", "same"), (1, "http://a.example/", "same"), (1, "http://a.example/", "other"), (None, "http://a.example/", "same"), (None, None, "alone")]
    folder = str(tmp_path / "archives")
    directory = warc.build_index(warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder), folder)
    got = [(r["page_id"], r["record_type"], r["refers_to"], r["html"]) for r in warc.read_archives(directory, folder).collect()]
    assert sorted(got, key=str) == sorted([(1, "response", None, "same"), (1, "revisit", 1, None), (1, "response", None, "other"),
                                           (None, "revisit", 1, None), (None, "response", None, "alone")], key=str)
    headers = [h for h, _ in warc.CaptureIndex(directory, folder).find("http://a.example/")]
    ids = {h["warc-record-id"]: h["warc-type"] for h in headers}
    assert len(ids) == len(headers) == 4 and {ids[h["warc-refers-to"]] for h in headers if "warc-refers-to" in h} == {"response"}


def test_url_keys_sort_by_reversed_host():
    assert warc.url_key("https://www.News.example.com:8080/A?b=C#d") == "com,example,news:8080)/a?b=c"


def test_pieces_without_ids_are_dealt_to_all_groups(spark):
    pieces = stored(spark.createDataFrame([(None, 0, 10)] * 400 + [(5, 0, 100)] * 9, "doc_id long, piece int, length long").repartition(4), "pieces")
    packed = packing.pack_pieces(pieces, packing.Capacity(tokens=100), group_pieces=50).collect()
    sizes = Counter(r["sequence_id"] >> 32 for r in packed)
    assert len(packed) == 409 and len(sizes) == 8 and max(sizes.values()) < 100
    held = Counter()
    for r in packed:
        held[r["sequence_id"]] += r["length"]
    assert max(held.values()) == 100 and len(held) <= 49 + 8


def test_words_that_differ_in_case_or_marks_are_encoded_as_the_library_does():
    encoder = TokenEncoder(open(vocabulary("word_bpe_49k.json"), encoding="utf-8").read())
    for text in ("It's don'T!! 'll. É'S., Σ. ΑΣ, a'. 's' $$'s ''s A_b_ _ __. 3.5.", "<|endoftext|>. <|ENDOFTEXT|>, a<|endoftext|>?", "İstanbul! ÄÖ. İ. e\u0301. слово, ÉCOLE Straße?"):
        assert encoder.encode(text) == encoder._encode(text)
