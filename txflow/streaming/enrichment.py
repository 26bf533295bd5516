"""The continuous enrichment job: topic -> transaction_data and error_logs.

Each micro-batch is decoded and routed once (the output columns are persisted; a batch read as
fewer splits than the cluster has cores is spread first), then written to both tables
under the load id ``<query id>-<batch id>``.  Both writes replace only their
own load partition, so a batch replayed after a failure - even one between
the two writes - rewrites the same partitions instead of adding rows, and a
query with a fresh checkpoint (a new query id) never overwrites an earlier
one.  Lookups are collapsed and snapshotted when the query starts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txflow.operators.decode import decode_items
from txflow.operators.routing import DEFAULT_THRESHOLD, accepted_rows, output_rows, rejected_rows, route
from txflow.session import prepare
from txflow.sources.tables import spread
from txflow.sources.warehouse import LOAD_COLUMN, append_errors, append_transactions, read_transactions
from txflow.streaming.common import drain, snapshot_lookups, topic_stream


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The stable id Spark stores in a streaming checkpoint (kept across restarts)."""
    text = "".join(r.value for r in spark.read.text(os.path.join(checkpoint, "metadata")).collect())
    return json.loads(text)["id"]


def start_enrichment(
    spark: SparkSession,
    topic_path: str,
    users: DataFrame,
    products: DataFrame,
    tables_root: str,
    checkpoint: str,
    threshold: float = DEFAULT_THRESHOLD,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    clock: Column | None = None,
    between_writes: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the enrichment stream.

    ``available_now`` drains what the topic holds and stops; otherwise the
    query runs every ``processing_time``.  ``between_writes`` is called with the
    batch id after the transaction write and before the error write (a hook
    for fault drills).
    """
    prepare(spark)
    user_side, product_side = snapshot_lookups(spark, users, products)
    stream = topic_stream(spark, topic_path, max_files_per_trigger)
    state: dict[str, str] = {}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if "id" not in state:
            state["id"] = query_id(batch.sparkSession, checkpoint)
        load_id = f"{state['id']}-{batch_id}"
        # Rows differ too much for the cache's compression to pay off.  The setting stays in the stream's own session.
        batch.sparkSession.conf.set("spark.sql.inMemoryColumnarStorage.compressed", "false")
        outputs = output_rows(route(decode_items(spread(batch)), user_side, product_side, threshold)).persist()
        try:
            append_transactions(accepted_rows(outputs), tables_root, load_id)
            if between_writes is not None:
                between_writes(batch_id)
            append_errors(rejected_rows(outputs, clock), tables_root, load_id)
        finally:
            outputs.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def rows_of_query(spark: SparkSession, tables_root: str, checkpoint: str, first_batch: int = 0) -> DataFrame:
    """The transaction_data rows that the query of ``checkpoint`` appended from batch ``first_batch`` on."""
    qid = query_id(spark, checkpoint)
    rows = read_transactions(spark, tables_root, with_load=True)
    batch = F.substring_index(LOAD_COLUMN, "-", -1).try_cast("bigint")
    return rows.where(F.col(LOAD_COLUMN).startswith(f"{qid}-") & (batch >= first_batch)).drop(LOAD_COLUMN)


def run_enrichment(
    spark: SparkSession,
    topic_path: str,
    users: DataFrame,
    products: DataFrame,
    tables_root: str,
    checkpoint: str,
    between_writes: Callable[[int], None] | None = None,
    **options,
) -> DataFrame:
    """Drain the topic through the enrichment stream and return the rows this run appended.

    A restart goes on after the last finished batch, so its rows are those
    from the first batch it wrote.
    """
    written: list[int] = []

    def note(batch_id: int) -> None:
        written.append(batch_id)
        if between_writes is not None:
            between_writes(batch_id)

    drain(start_enrichment(spark, topic_path, users, products, tables_root, checkpoint, between_writes=note, **options))
    rows = rows_of_query(spark, tables_root, checkpoint, min(written, default=0))
    return rows if written else rows.limit(0)
