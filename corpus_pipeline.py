"""From a documents table to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns documents with the same columns;
the last returns the packed pieces. Between stages the documents are written as Parquet in the shared
checkpoint folder, so a stage never repeats the work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from secmdm.llm import decontaminate, exact_dedup, near_duplicates, packing, quality_classifier
from secmdm.llm.jobs import END_ID, WORD_VOCABULARY, vocabulary
from secmdm.llm.storage import ROW_KEY, keep_decided, number_rows, stored
from secmdm.session import prepare


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_classifier.keep_good(docs, quality_classifier.learn_quality(docs, labels, docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    docs = number_rows(docs)
    return keep_decided(docs, exact_dedup.find_copies(docs, row_key=ROW_KEY))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    docs = number_rows(docs)
    return keep_decided(docs, near_duplicates.find_near_duplicates(docs, row_key=ROW_KEY))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    docs = number_rows(docs)
    texts = docs.select(F.col(ROW_KEY).alias("doc_id"), "text")  # each row is a document of its own
    leaks = decontaminate.find_leaks(texts, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return keep_decided(docs, leaks.select(F.col("doc_id").alias(ROW_KEY), F.lit(False).alias("kept")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents that are left into sequences of 4096 tokens."""
    return packing.pack_documents(spark, docs, vocabulary(WORD_VOCABULARY), END_ID)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` of ``folder``, writing each one's result."""
    prepare(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
