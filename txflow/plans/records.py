"""Jobs on whole transaction records: re-encoding, cross-route duplicates, reprocessing errors."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.operators.bulk_load import checked_records, good_rows
from txflow.operators.lookups import PRODUCTS, USERS, lookup_side
from txflow.operators.routing import (
    DEFAULT_THRESHOLD,
    error_message_column,
    error_rows,
    route,
    transaction_rows,
)
from txflow.plans.enrichment import enrich_topic_batch, error_log_entries, lookup_sides
from txflow.session import prepare
from txflow.sources.tables import read_csv_files
from txflow.sources.warehouse import append_errors, append_transactions

JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
TRANSACTION_JSON_SCHEMA = (
    "user_id string, user_name string, user_email string, product_id string, product_name string, "
    "product_category string, transaction_amount double, transaction_time timestamp"
)


def encode(rows: DataFrame) -> DataFrame:
    """Rows to UTF-8 JSON messages: every column a member, NULL as null, times with six fraction digits."""
    return rows.select(F.encode(F.to_json(F.struct(*rows.columns), JSON_OPTIONS), "UTF-8").alias("value"))


def decode_transactions(messages: DataFrame) -> DataFrame:
    """The inverse of :func:`encode` for transaction rows."""
    return messages.select(
        F.from_json(F.col("value").cast("string"), TRANSACTION_JSON_SCHEMA, JSON_OPTIONS).alias("r")
    ).select("r.*")


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted transaction rows as UTF-8 JSON messages for a downstream topic."""
    return encode(enrich_topic_batch(spark, folder))


_TUPLE = ("user_id", "product_id", "transaction_amount", "transaction_time")


def _tuple_counts(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(*_TUPLE).agg(F.count(F.lit(1)).alias(name))


def cross_route_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions present both in the topic's accepted rows and in the bulk load's good rows."""
    prepare(spark)
    topic = _tuple_counts(enrich_topic_batch(spark, folder), "topic_rows")
    loads = _tuple_counts(good_rows(checked_records(read_csv_files(spark, folder))), "load_rows")
    right = loads.select(*[F.col(c).alias(f"_l_{c}") for c in _TUPLE], "load_rows")
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_l_{c}")) for c in _TUPLE])
    return topic.join(right, cond, "inner").select(*_TUPLE, "topic_rows", "load_rows")


def lookup_failures(error_logs: DataFrame) -> DataFrame:
    """The error_logs rows written for a user or product lookup miss."""
    return error_logs.where(
        F.col("error_message").startswith("User ID ") | F.col("error_message").startswith("Product ID ")
    )


def reroute(failures: DataFrame, users: DataFrame, products: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Route the original records of lookup failures again with collapsed lookups (see ``lookup_side``)."""
    items = failures.select(
        F.col("original_record").alias("item_text"),
        F.col("error_message").alias("old_message"),
        F.try_parse_json("original_record").alias("item"),
    ).withColumn("malformed", F.col("item").isNull())
    return route(items, users, products, threshold)


def reprocess_rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup failures of the batch run, routed again against the lookups as they are now."""
    failures = lookup_failures(error_log_entries(spark, folder))
    users, products = lookup_sides(spark, folder)
    routed = reroute(failures, users, products)
    return routed.select(
        F.col("item_text").alias("original_record"),
        "old_message",
        F.col("outcome").alias("new_outcome"),
        error_message_column().alias("new_message"),
    )


def reprocess_into_tables(
    spark: SparkSession,
    error_logs: DataFrame,
    users: DataFrame,
    products: DataFrame,
    tables_root: str,
    clock: Column | None = None,
    load_id: str | None = None,
) -> dict[str, int]:
    """Append newly accepted records to transaction_data and still-failing ones to error_logs.

    ``users`` and ``products`` are the raw lookup tables as they are now; they
    are collapsed here, like every other use of the lookups.

    Both writes read one persisted routing and share one load id, so a retry
    replaces its own earlier attempt.  Returns the number of records per new
    outcome.
    """
    load_id = load_id or f"reprocess-{uuid.uuid4().hex}"
    user_side, product_side = lookup_side(users, USERS), lookup_side(products, PRODUCTS)
    routed = reroute(lookup_failures(error_logs), user_side, product_side).persist()
    try:
        append_transactions(transaction_rows(routed), tables_root, load_id)
        append_errors(error_rows(routed, clock), tables_root, load_id)
        counts = routed.groupBy("outcome").count().collect()
    finally:
        routed.unpersist()
    return {r["outcome"]: int(r["count"]) for r in counts}

