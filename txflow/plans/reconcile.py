"""Loads that account for what they read: every request, file and fetch, also those that brought nothing."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.operators.decode import decode_items
from txflow.operators.lookups import PRODUCTS, USERS, lookup_side
from txflow.operators.routing import OUTCOMES, accepted_rows, output_rows, rejected_rows, route
from txflow.plans.ingestion import message_rows
from txflow.session import materialize, prepare, scratch_path
from txflow.sources.api import fetch_urls
from txflow.sources.csv_drops import is_export
from txflow.sources.tables import read_api_responses, read_csv_files, read_product_lookup, read_user_lookup
from txflow.sources.topic import publish, to_messages
from txflow.sources.warehouse import append_errors, append_transactions


def publish_answers(requests: DataFrame, topic_dir: str, log_path: str, run_id: str | None = None, **options) -> DataFrame:
    """Fetch the ``url`` of every request, publish each answer as one message, and log all requests; ``options`` go to ``fetch_urls``.

    An answer (status 200) becomes a message byte for byte, an empty one an
    empty message; any other request publishes nothing and stops no other.
    Answers are stored as they come in, and both the topic and the log are
    written from there: a retried write never fetches again, so the two agree.
    The log has the requests' columns but ``url``, and ``fetched_at, status,
    content_type, answered``; the returned rows also have the message's ``value``.
    """
    prepare(requests.sparkSession)
    answers = materialize(fetch_urls(requests, as_bytes=True, **options).drop("url"))
    answered = (F.col("status") == 200) & F.col("body").isNotNull()
    found = answers.withColumn("answered", answered).withColumn("value", F.when(answered, F.col("body")))
    run = F.lit(run_id or uuid.uuid4().hex)
    msg_id = F.xxhash64(run, "fetch_id").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    messages = found.where("answered").select(msg_id.alias("msg_id"), F.col("fetched_at").alias("publish_time"), "value")
    messages.write.mode("append").parquet(topic_dir)
    found.drop("body", "value").write.mode("append").parquet(log_path)
    return found.select("fetch_id", "answered", "value")


def load_sources(
    csv_files: DataFrame,
    api_responses: DataFrame,
    users: DataFrame,
    products: DataFrame,
    topic_dir: str,
    tables_root: str,
    run_id: str | None = None,
    clock: Column | None = None,
) -> DataFrame:
    """Publish all exports and fetches, route their items into both tables, and count them for each input.

    One row for each export file (``csv``, its path) and each fetch (``api``, its
    id), zeros where it brought nothing: ``messages`` published, ``items`` decoded
    from them, and the items of each outcome.  Messages are stored with their
    origin first; the topic, the tables and the counts all come from there.
    """
    prepare(csv_files.sparkSession)
    run_id = run_id or uuid.uuid4().hex
    texts = message_rows(csv_files, api_responses).where(F.col("text").isNotNull())
    messages = materialize(to_messages(texts, run_id))
    publish(messages, topic_dir)

    origin = ("source", "source_ref")
    sides = lookup_side(users, USERS), lookup_side(products, PRODUCTS)
    outputs = materialize(output_rows(route(decode_items(messages, keep=origin), *sides), keep=origin))
    append_transactions(accepted_rows(outputs), tables_root, run_id)
    append_errors(rejected_rows(outputs, clock), tables_root, run_id)

    exports = csv_files.where(is_export(F.col("path"))).select(F.lit("csv").alias("source"), F.col("path").alias("source_ref"))
    fetches = api_responses.select(F.lit("api").alias("source"), F.col("fetch_id").cast("string").alias("source_ref"))
    # Everything that counts is one row of a union, so one aggregation covers inputs without messages too.
    none = F.lit(None).cast("string").alias("what")
    events = exports.unionByName(fetches).select(*origin, none)
    events = events.unionByName(messages.select(*origin, F.lit("message").alias("what")))
    events = events.unionByName(outputs.select(*origin, F.col("outcome").alias("what")))
    counts = {name: F.count(F.when(F.col("what") == name, 1)) for name in ("message", *OUTCOMES)}
    items = F.count(F.when(F.col("what").isin(*OUTCOMES), 1)).alias("items")
    return events.groupBy(*origin).agg(counts["message"].alias("messages"), items, *[counts[o].alias(o) for o in OUTCOMES])


def load_and_reconcile_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every record of each CSV export and API fetch, from publishing it to the two tables."""
    run = scratch_path(spark, "reconcile")
    return load_sources(
        read_csv_files(spark, folder), read_api_responses(spark, folder),
        read_user_lookup(spark, folder), read_product_lookup(spark, folder),
        os.path.join(run, "topic"), os.path.join(run, "tables"),
    )
