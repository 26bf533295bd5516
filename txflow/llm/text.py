"""Shared steps of the corpus operators: reading documents and running Python over their texts in Arrow batches."""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from txflow.session import prepare, scratch_path
from txflow.sources.tables import read_table, spread

#: Bytes of an Arrow batch: a Python worker holds one batch of whole texts, so long documents make small batches.
BATCH_BYTES = "4m"
#: Parquet options for rows of megabytes: a task writes or reads one row group at a time, which otherwise has 100 rows or more.
ROW_GROUP = {"parquet.block.size": 1 << 24, "parquet.page.size.row.check.min": 1}


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """``doc_id, text`` (or the given columns) of the documents table, spread over the cluster."""
    prepare(spark)
    return spread(read_table(spark, folder, "documents").select(*(columns or ("doc_id", "text"))))


def map_batches(rows: DataFrame, step: Callable[..., dict], schema: str, batch_rows: int = 1 << 16) -> DataFrame:
    """Apply ``step(*columns)`` to the rows in Arrow batches; it gets Arrow arrays and returns ``{name: values}``.

    A step may instead be a generator function over the batches' columns
    (marked by ``step.whole = True``) where it keeps state over a partition.
    Where a step makes much of each row, ``batch_rows`` keeps its batches small.
    """
    spark = rows.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    target = to_arrow_schema(spark.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (batch.slice(i, batch_rows) for batch in batches for i in range(0, batch.num_rows, batch_rows))
        if getattr(step, "whole", False):
            found = step(piece.columns for piece in pieces)
        else:
            found = (step(*piece.columns) for piece in pieces)
        for values in found:
            yield pa.record_batch([pa.array(values[f.name], type=f.type) for f in target], schema=target)

    return rows.mapInArrow(run, schema)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text, nulls as empty."""
    return texts.fill_null("").cast(pa.binary()).to_pylist()


def strings(texts: pa.Array) -> list[str]:
    """Each text, nulls as empty."""
    return texts.fill_null("").to_pylist()


def fold(doc_id: int, folds: int) -> int:
    """The fold of a document: the CRC-32 of its id's decimal text, modulo ``folds``."""
    return zlib.crc32(str(doc_id).encode()) % folds


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder`` (by default the one that TOKENIZER_DIR names), read on the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class Memo(dict):
    """Results by key, computed by ``make`` when missing.

    Memory stays bounded: once ``size`` results are held they become the older
    half, of which only those asked for again are carried on, and results of
    long keys are not held at all.
    """

    def __init__(self, make: Callable, size: int = 250_000, longest: int = 80):
        super().__init__()
        self.make, self.size, self.longest, self.older = make, size, longest, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
            if len(key) > self.longest:
                return value
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def stored(rows: DataFrame, name: str, **options) -> DataFrame:
    """Write ``rows`` to a new table in the shared checkpoint folder, compressed, and read them back.

    Rows of megabytes need :data:`ROW_GROUP` among the ``options``.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.options(compression="zstd", **options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
