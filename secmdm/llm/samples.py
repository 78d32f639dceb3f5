"""Which labelled documents a model learns from."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secmdm.llm.shingles import shingle_set


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def hashed_share(rows: DataFrame, most: int, total: int | None = None) -> Column:
    """A condition on ``doc_id`` that about ``most`` of the rows meet, or all if there are fewer.

    It depends on the id alone, so the same documents are drawn from every table.
    """
    total = rows.count() if total is None else total
    if total <= most:
        return F.col("doc_id").isNotNull()
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(1_000_000)) < round(1_000_000 * most / total)


def without_copies(rows: DataFrame, rounds: int = 3) -> DataFrame:
    """Rows with most exact and near copies of their ``text`` left out, for bounded samples.

    Of texts with the same smallest word n-gram number one stays, under several orders of the
    numbers; two texts share one as often as their n-gram sets are similar.
    """
    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [*batch.columns]
            sets = [shingle_set(text or "") for text in batch.column(batch.schema.get_field_index("text")).to_pylist()]
            for turn in range(rounds):
                turned = [(s << turn * 16 | s >> (64 - turn * 16)) if turn else s for s in sets]
                out.append(pa.array([int(t.min() >> 1) if len(t) else 0 for t in turned], pa.int64()))
            yield pa.RecordBatch.from_arrays(out, names=[*batch.schema.names, *keys])

    keys = [f"_smallest{turn}" for turn in range(rounds)]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema] + [f"{k} long" for k in keys])
    out = rows.mapInArrow(smallest, schema)
    for key in keys:
        out = out.dropDuplicates([key])
    return out.drop(*keys)
