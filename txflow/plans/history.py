"""Reprocessing the topic as it was processed at the time, and one table of distinct transactions.

A backfill that used today's lookups would change names, and even which items
are accepted.  :func:`backfill` gives each item the lookup rows that were in
force when its message was published, so it repeats what the stream wrote.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.operators.bulk_load import checked_records, good_rows
from txflow.operators.decode import decode_items
from txflow.operators.lookups import PRODUCTS, USERS, history, join_side
from txflow.operators.routing import (
    ACCEPTED,
    DEFAULT_THRESHOLD,
    TRANSACTION_COLUMNS,
    accepted_rows,
    output_rows,
    rejected_rows,
    route,
)
from txflow.plans.enrichment import enrich_topic_batch
from txflow.session import materialize, prepare, scratch_path
from txflow.sources.tables import read_csv_files, read_product_snapshots, read_topic, read_user_snapshots
from txflow.sources.warehouse import append_errors, append_transactions

ITEM = ("msg_id", "item_index")


def backfill(
    messages: DataFrame,
    user_snapshots: DataFrame,
    product_snapshots: DataFrame,
    tables_root: str,
    threshold: float = DEFAULT_THRESHOLD,
    clock: Column | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Route all messages with the lookups of their time, and append the results to ``transaction_data`` and ``error_logs``.

    Snapshots have a ``started_at`` beside the lookup's columns.  Both tables are
    written from one stored routing under one load id, so a retry with the same
    id replaces its earlier attempt.  Returns the accepted rows, with the
    ``msg_id`` and ``item_index`` they came from.
    """
    load_id = load_id or f"backfill-{uuid.uuid4().hex}"
    users = join_side(materialize(history(user_snapshots, USERS)))
    products = join_side(materialize(history(product_snapshots, PRODUCTS)))
    routed = route(decode_items(messages), users, products, threshold, at=F.col("publish_time"))
    outputs = materialize(output_rows(routed, keep=ITEM))
    append_transactions(accepted_rows(outputs), tables_root, load_id)
    append_errors(rejected_rows(outputs, clock), tables_root, load_id)
    return outputs.where(F.col("outcome") == ACCEPTED).select(*ITEM, *TRANSACTION_COLUMNS)


def backfill_past_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """The accepted items of the whole topic, enriched as the stream did when they were published."""
    prepare(spark)
    tables = os.path.join(scratch_path(spark, "backfill"), "tables")
    return backfill(read_topic(spark, folder), read_user_snapshots(spark, folder), read_product_snapshots(spark, folder), tables)


#: What makes two rows the same transaction (NULL equals NULL), and what comes with it.
TRANSACTION_KEY = ("user_id", "product_id", "transaction_amount", "transaction_time")
ATTRIBUTES = ("user_name", "user_email", "product_name", "product_category")


def counted(rows: DataFrame, route_name: str) -> DataFrame:
    """Transaction rows of one route (``topic`` or ``load``), each counting once for it."""
    counts = [F.lit(int(name == route_name)).cast("bigint").alias(f"{name}_rows") for name in ("topic", "load")]
    return rows.select(*TRANSACTION_COLUMNS, *counts)


def consolidate(*parts: DataFrame) -> DataFrame:
    """One row for each transaction of the ``parts``, with the number of rows each route brought.

    A part is :func:`counted` rows or an earlier result, so new arrivals are
    merged into a stored table as they are into each other.  The attributes come
    together from one row: one of the topic, which enriches them, before any
    bulk-loaded one, and the greatest of those.  All of it aggregates before the
    shuffle, so a transaction that arrived a million times is no burden.
    """
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    source = F.max(F.struct((F.col("topic_rows") > 0).alias("enriched"), *ATTRIBUTES)).alias("source")
    merged = rows.groupBy(*TRANSACTION_KEY).agg(source, F.sum("topic_rows").alias("topic_rows"), F.sum("load_rows").alias("load_rows"))
    attributes = {name: F.col(f"source.{name}") for name in ATTRIBUTES}
    return merged.select(*[attributes.get(name, F.col(name)).alias(name) for name in TRANSACTION_COLUMNS], "topic_rows", "load_rows")


def consolidate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction once, whether it came by the topic, by bulk load or by both, however often."""
    prepare(spark)
    loads = good_rows(checked_records(read_csv_files(spark, folder)))
    return consolidate(counted(enrich_topic_batch(spark, folder), "topic"), counted(loads, "load"))
