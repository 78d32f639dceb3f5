"""One job per operator, over the tables of a folder.

Each job takes a session and the folder that holds ``documents``, ``labels``, ``pages``,
``benchmark`` and ``embeddings`` as Parquet. Vocabulary files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secmdm.functions.groups import with_group_figures
from secmdm.llm import (
    decontaminate, exact_dedup, language_id, near_duplicates, nearest_neighbours, packing, quality_classifier, token_counts, token_files,
    toxicity, vector_codes, warc, whitening,
)
from secmdm.llm.samples import fold
from secmdm.llm.storage import ROW_KEY, number_rows
from secmdm.session import prepare, scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_ID = 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds of five."""
    held_out = fold("doc_id", 5) == 0
    scores = toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document in the byte-level vocabulary, and which exceed 1024."""
    return token_counts.count_tokens(spark, _table(spark, folder, "documents"), vocabulary(BYTE_VOCABULARY))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the tokenised corpus as flat files, reads it back and gives each document's place and checksum."""
    out = scratch_path(spark, "token-files")
    token_files.write_token_files(spark, _table(spark, folder, "documents"), vocabulary(WORD_VOCABULARY), out, END_ID)
    return token_files.read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or edited."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical text, and which one of each stays."""
    return exact_dedup.find_copies(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three folds of four."""
    docs = _table(spark, folder, "documents")
    held_out = fold("doc_id", 4) == 2
    found = language_id.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels and the unlabelled text of four folds of five."""
    docs = _table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    scores = quality_classifier.score_quality(docs, _table(spark, folder, "labels").where(~held_out), docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their place in sequences of 4096 tokens."""
    return packing.pack_documents(spark, _table(spark, folder, "documents"), vocabulary(WORD_VOCABULARY), END_ID)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to web archives, reads them back through the index and describes each record."""
    pages = number_rows(_table(spark, folder, "pages"))
    out = scratch_path(spark, "archives")
    directory = warc.build_index(warc.write_archives(pages, out, row_key=ROW_KEY), out)
    return warc.read_archives(directory, out).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose sets of five-word n-grams are at least 0.8 similar."""
    docs = number_rows(_table(spark, folder, "documents"))
    return near_duplicates.find_near_duplicates(docs, row_key=ROW_KEY).drop(ROW_KEY)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's whitened components, fitted on all embeddings."""
    vectors = _table(spark, folder, "embeddings")
    return whitening.whiten(vectors, whitening.fit_whitening(vectors))


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code, its error and the error of all embeddings with its label."""
    codes = vector_codes.compress_vectors(_table(spark, folder, "embeddings"))
    summed = with_group_figures(codes, ["label"], F.sum("error").alias("label_error"))
    return summed.select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours.nearest_neighbours(_table(spark, folder, "embeddings"))
