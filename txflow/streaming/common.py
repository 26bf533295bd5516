"""Shared pieces of the streaming jobs: the topic stream, lookup snapshots and result sinks.

Result tables of stateful jobs are *update logs*: every micro-batch appends
the rows it changed under its own ``batch`` partition (written with dynamic
partition overwrite, so a replayed batch replaces itself), and readers take,
per key, the rows of the newest batch that touched it.  Writes stay
append-only and proportional to the batch, however large the result grows.
"""

from __future__ import annotations

import glob
import os
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txflow.operators.decode import decode_items
from txflow.operators.lookups import PRODUCTS, USERS, collapse, join_side
from txflow.operators.routing import DEFAULT_THRESHOLD, route
from txflow.session import checkpoint_dir, prepare
from txflow.sources.tables import read_or_empty
from txflow.sources.topic import MESSAGE_SCHEMA

BATCH_COLUMN = "batch"


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-match glob."""
    if os.path.isfile(path) and not glob.has_magic(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def topic_stream(spark: SparkSession, topic_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(topic_path))


def snapshot_lookups(
    spark: SparkSession, users: DataFrame, products: DataFrame, max_broadcast_rows: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Collapse both lookups once and checkpoint them: the stream sees this snapshot until restarted."""
    checkpoint_dir(spark)
    u = collapse(users, USERS).checkpoint(eager=True)
    p = collapse(products, PRODUCTS).checkpoint(eager=True)
    return join_side(u, max_broadcast_rows), join_side(p, max_broadcast_rows)


def routed_stream(
    spark: SparkSession,
    topic_path: str,
    users: DataFrame,
    products: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming items with enrichment and outcome (stream-static joins with the lookup snapshots)."""
    prepare(spark)
    items = decode_items(topic_stream(spark, topic_path, max_files_per_trigger))
    return route(items, users, products, threshold)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for one run's checkpoint and outputs."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def update_log_writer(out_dir: str):
    """foreachBatch function appending a batch's changed rows under its batch number."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(out_dir)
        )

    return write


def start(
    stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, processing_time: str | None = None
) -> StreamingQuery:
    """Start a query that hands changed rows to ``write`` batch by batch.

    With ``processing_time`` (such as ``"1 minute"``) it runs until stopped;
    without, it processes what is there and ends.  Started again with the same
    checkpoint, it goes on where it stopped.
    """
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_latest(spark: SparkSession, out_dir: str, keys: list[str], schema: str, before: int | None = None) -> DataFrame:
    """Per key, the rows of the newest batch that wrote that key; with ``before``, of the batches before that one."""
    log = read_or_empty(spark, out_dir, f"{schema}, {BATCH_COLUMN} bigint")
    if before is not None:
        log = log.where(F.col(BATCH_COLUMN) < before)
    newest = log.groupBy(*keys).agg(F.max(BATCH_COLUMN).alias("_newest"))
    right = newest.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_newest")
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    cond = cond & (F.col(BATCH_COLUMN) == F.col("_newest"))
    columns = [c.strip().split(" ")[0].strip("`") for c in schema.split(",")]
    return log.join(right, cond, "left_semi").select(*columns)


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process what is there and stop; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query
