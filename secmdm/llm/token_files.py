"""A tokenised corpus as flat binary files: writing it in document order and reading it back.

Each partition of the sorted corpus gives three files that start with the same name:
``.ids`` holds the token ids of its documents one after the other (little-endian, 16 or 32 bits),
``.ends`` one unsigned 64-bit number per document, the ids in the file up to its end, and
``.docs`` one signed 64-bit doc_id per document. The table in ``manifest`` lists the files in
order with their counts and their base: the number of ids in all files before, a prefix sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from secmdm.llm.storage import open_folder, prepare_text_session, read_numbers
from secmdm.llm.token_ids import encoder_for, id_type

#: Stands for a null doc_id in a ``.docs`` file.
NO_DOC = np.iinfo(np.int64).min


def write_token_files(spark: SparkSession, docs: DataFrame, vocabulary_path: str, folder: str,
                      end_id: int | None = None) -> DataFrame:
    """Writes the ids of every whole text of ``docs`` to ``folder`` in ascending doc_id order.

    Returns the manifest: ``part, name, dtype, n_docs, n_tokens, base``, one row per file group.
    ``end_id`` closes each document. Null texts count as empty and repeated rows are all written;
    a null doc_id sorts first. An attempt that dies leaves files that no manifest row names.
    """
    prepare_text_session(spark)
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = f.read()
    shared = spark.sparkContext.broadcast(vocabulary)
    dtype = id_type(Tokenizer.from_str(vocabulary))
    end = b"" if end_id is None else np.array([end_id], dtype).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder = encoder_for(shared.value)
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid4().hex}"
        n_docs = n_bytes = 0
        width = np.dtype(dtype).itemsize
        with (store.open_output_stream(f"{root}/{name}.ids") as ids, store.open_output_stream(f"{root}/{name}.ends") as ends,
              store.open_output_stream(f"{root}/{name}.docs") as doc_ids):
            for batch in _with(first, batches):
                coded = [encoder.encode(text) + end for text in batch.column(1).to_pylist()]
                sizes = np.fromiter(map(len, coded), np.uint64, len(coded))
                ends.write(((np.cumsum(sizes) + np.uint64(n_bytes)) // np.uint64(width)).astype("<u8").tobytes())
                doc_ids.write(batch.column(0).fill_null(int(NO_DOC)).to_numpy().astype("<i8").tobytes())
                ids.write(b"".join(coded))
                n_docs += len(coded)
                n_bytes += int(sizes.sum())
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "dtype": [dtype], "n_docs": [n_docs],
                                          "n_tokens": [n_bytes // width]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    written = (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .mapInArrow(write, "part long, name string, dtype string, n_docs long, n_tokens long"))
    manifest = f"{folder.rstrip('/')}/manifest"
    written.write.parquet(manifest)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The file groups of a folder with ``base``, the ids in all groups before each."""
    files = spark.read.parquet(f"{folder.rstrip('/')}/manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file group
    return files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in a folder of token files.

    ``start`` counts the ids of all documents before it; ``ids`` holds the document's ids as
    little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for group in (row for batch in batches for row in batch.to_pylist()):
            at = f"{root}/{group['name']}"
            ids, ends = read_numbers(store, f"{at}.ids", group["dtype"]), read_numbers(store, f"{at}.ends", "<u8")
            docs = read_numbers(store, f"{at}.docs", "<i8")
            starts = np.concatenate([np.zeros(1, np.int64), ends.astype(np.int64)])
            for i in range(0, len(docs), 500):
                cut = starts[i:i + 501]
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs[i:i + 500], mask=docs[i:i + 500] == NO_DOC),
                    pa.array(cut[:-1] + group["base"]),
                    pa.array(np.diff(cut)),
                    pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(cut, cut[1:])], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    manifest = read_manifest(spark, folder)
    tasks = max(manifest.count(), 1)
    return manifest.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _with(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest
