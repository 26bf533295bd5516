"""Merging the many small files that frequent loads leave in an output table.

Every load writes a partition of its own, a stream one per micro-batch.
:func:`compact` rewrites the rows of small loads as few large files in a new
partition, and then publishes it with a single record, which names the loads it
stands for.  Readers follow the records: before one appears they see the old
partitions only, and from then on the merged one only.  A merge that breaks off
leaves nothing visible and is simply run again.

Replaced partitions stay on disk, unread; :func:`replaced_loads` lists them for
whoever cleans up the storage.  A load that is written again after it was merged
(a stream's last batch, replayed after a crash) stays hidden too, so its rows
are not there twice.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.sources.warehouse import (
    ERROR_LOGS,
    ERROR_SCHEMA,
    LOAD_COLUMN,
    MERGED,
    TRANSACTION_DATA,
    TRANSACTION_SCHEMA,
    live_rows,
    merge_records,
    merges_dir,
    table_dir,
    write_load,
)

SCHEMAS = {TRANSACTION_DATA: TRANSACTION_SCHEMA, ERROR_LOGS: ERROR_SCHEMA}
#: Size that merged files are given, before compression gains from rows that are alike.
FILE_BYTES = 256 << 20
#: A stream's load: its query's id and the number of the batch.
STREAM_LOAD = r"^([0-9a-f-]{36})-(\d+)$"


def live_files(spark: SparkSession, tables_root: str, name: str) -> DataFrame:
    """``load_id, file_path, file_size`` of every file with rows that readers of the table see."""
    rows = live_rows(spark, table_dir(tables_root, name), SCHEMAS[name])
    if not rows.inputFiles():
        return spark.createDataFrame([], f"{LOAD_COLUMN} string, file_path string, file_size bigint")
    return rows.select(LOAD_COLUMN, "_metadata.file_path", "_metadata.file_size").distinct()


def closed_loads(loads: DataFrame) -> DataFrame:
    """The loads that no running stream can still be writing: all but the newest batch of each query."""
    query, batch = (F.regexp_extract(LOAD_COLUMN, STREAM_LOAD, i) for i in (1, 2))
    numbered = loads.withColumn("_query", query).withColumn("_batch", batch.try_cast("bigint"))
    newest = numbered.where("_batch is not null").groupBy("_query").agg(F.max("_batch").alias("_newest"))
    joined = numbered.join(newest, "_query", "left")
    return joined.where(F.col("_newest").isNull() | (F.col("_batch") < F.col("_newest"))).select(*loads.columns)


def compact(spark: SparkSession, tables_root: str, name: str, running: bool = True, file_bytes: int = FILE_BYTES) -> dict[str, int]:
    """Merge the small files of ``transaction_data`` or ``error_logs``; returns the number of ``files_before`` and ``files_after``.

    Loads whose files are half of ``file_bytes`` or larger on average stay as
    they are.  While a stream is ``running``, its newest batch is left alone;
    with it stopped, that is merged as well.  No row changes, and the stream goes
    on from its checkpoint afterwards.  What a compaction merged can no longer be
    told apart by load.
    """
    files = live_files(spark, tables_root, name)
    loads = files.groupBy(LOAD_COLUMN).agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))
    before = loads.agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]
    small = (closed_loads(loads) if running else loads).where(F.col("bytes") < F.col("files") * file_bytes / 2)
    # One row for each load, as in Spark's own listing of the table's folders.
    chosen = small.collect()
    wanted = ceil(sum(row["bytes"] for row in chosen) / file_bytes)
    if sum(row["files"] for row in chosen) > wanted:
        merged, ids = f"{MERGED}{uuid.uuid4().hex}", [row[LOAD_COLUMN] for row in chosen]
        rows = live_rows(spark, table_dir(tables_root, name), SCHEMAS[name]).where(F.col(LOAD_COLUMN).isin(ids))
        write_load(rows.drop(LOAD_COLUMN).coalesce(wanted), table_dir(tables_root, name), merged)
        # A single file, so that the record appears at once.
        record = spark.createDataFrame([(merged, load) for load in ids], "merged string, replaced string")
        record.coalesce(1).write.mode("append").parquet(merges_dir(table_dir(tables_root, name)))
    return {"files_before": before, "files_after": live_files(spark, tables_root, name).count()}


def replaced_loads(spark: SparkSession, tables_root: str, name: str) -> list[str]:
    """The loads that merged ones stand for.  Nothing reads their partitions any more."""
    return sorted({row["replaced"] for row in merge_records(spark, table_dir(tables_root, name))})


def compacted_tables(spark: SparkSession, tables_root: str) -> DataFrame:
    """Merge the files of both tables, whose stream has stopped, and read all their rows back, each with its ``table_name``."""
    # A merge has one task for each large file, which would leave most of a cluster idle: both run at once.
    with ThreadPoolExecutor(len(SCHEMAS)) as pool:
        list(pool.map(lambda name: compact(spark, tables_root, name, running=False), SCHEMAS))
    found = []
    for name, schema in SCHEMAS.items():
        rows = live_rows(spark, table_dir(tables_root, name), schema).drop(LOAD_COLUMN)
        found.append(rows.select(F.lit(name).alias("table_name"), "*"))
    return found[0].unionByName(found[1], allowMissingColumns=True)
