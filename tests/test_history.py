"""Backfills with past lookups, and consolidation of transactions from several routes."""

import datetime as dt

import pytest
from helpers import rows_of, same_rows
from pyspark.sql import functions as F

from txflow.operators.decode import decode_items
from txflow.operators.lookups import PRODUCTS, USERS, collapse, history
from txflow.operators.routing import TRANSACTION_COLUMNS, error_rows, route, transaction_rows
from txflow.plans.enrichment import enrich_topic_batch
from txflow.plans.files import bulk_load_csv
from txflow.plans.history import (
    TRANSACTION_KEY,
    backfill,
    backfill_past_lookups,
    consolidate,
    consolidate_transactions,
    counted,
)
from txflow.sources.tables import (
    read_product_lookup,
    read_product_snapshots,
    read_topic,
    read_user_lookup,
    read_user_snapshots,
)
from txflow.sources.warehouse import read_errors, read_transactions


def day(n):
    return dt.datetime(2026, 3, n)


def test_versions_hold_from_start_to_start(spark):
    # Made-up lookup as read at three starts: a changes back and forth, b is gone for one start, c only repeats, d comes last.
    reads = {
        1: [("a", "x", None), ("b", "y", None), ("c", "z", "m"), ("c", "z", "m"), (None, "n", None)],
        2: [("a", "x2", None), ("c", "z", "m"), ("c", "a", "z"), (None, "n", None)],
        3: [("a", "x", None), ("b", "y", None), ("c", "z", "m"), ("d", None, None), (None, "n", None)],
    }
    rows = [(day(n), *row) for n, own in reads.items() for row in own]
    table = spark.createDataFrame(rows, "started_at timestamp, user_id string, user_name string, user_email string")
    want = [
        ("a", "x", None, None, day(2)), ("a", "x2", None, day(2), day(3)), ("a", "x", None, day(3), None),
        ("b", "y", None, None, day(2)), ("b", "y", None, day(3), None),
        ("c", "z", "m", None, None), ("d", None, None, day(3), None), (None, "n", None, None, None),
    ]
    same_rows(rows_of(history(table, USERS)), want)


def in_force(snapshots, starts, n):
    """The rows of the n-th start, and when its time began and ended."""
    return snapshots.where(F.col("started_at") == starts[n]).drop("started_at")


def test_backfill_equals_routing_each_period_by_itself(spark, small, workdir):
    topic, users, products = read_topic(spark, small), read_user_snapshots(spark, small), read_product_snapshots(spark, small)
    clock = F.lit("2026-05-01 00:00:00").cast("timestamp")
    found = backfill(topic, users, products, workdir, clock=clock)
    starts = [r[0] for r in users.select("started_at").distinct().orderBy("started_at").collect()]
    assert len(starts) > 1
    accepted, refused = [], []
    for n, start in enumerate(starts):
        period = topic.where((F.col("publish_time") >= start) | F.lit(n == 0))
        if n + 1 < len(starts):
            period = period.where(F.col("publish_time") < starts[n + 1])
        sides = collapse(in_force(users, starts, n), USERS), collapse(in_force(products, starts, n), PRODUCTS)
        routed = route(decode_items(period), *sides)
        accepted += rows_of(transaction_rows(routed))
        refused += rows_of(error_rows(routed, clock))
    same_rows(rows_of(found, TRANSACTION_COLUMNS), accepted)
    same_rows(rows_of(read_transactions(spark, workdir)), accepted)
    same_rows(rows_of(read_errors(spark, workdir)), refused)


def test_a_single_start_gives_the_batch_enrichment(spark, small, workdir):
    start = F.lit("2026-02-01 00:00:00").cast("timestamp").alias("started_at")
    users, products = read_user_lookup(spark, small).select(start, "*"), read_product_lookup(spark, small).select(start, "*")
    found = backfill(read_topic(spark, small), users, products, workdir)
    same_rows(rows_of(found, TRANSACTION_COLUMNS), rows_of(enrich_topic_batch(spark, small)))


def test_backfill_query_has_its_columns(spark, small):
    assert backfill_past_lookups(spark, small).columns == ["msg_id", "item_index", *TRANSACTION_COLUMNS]


@pytest.fixture()
def arrivals(spark):
    """Made-up rows of both routes: one transaction in both, one with NULLs loaded twice with different names."""
    schema = (
        "user_id string, user_name string, user_email string, product_id string, product_name string,"
        " product_category string, transaction_amount double, transaction_time timestamp"
    )
    topic = [("u1", "Ann", "a@x", "p1", "Pen", "Office", 12.0, day(1))] * 2
    loads = [
        ("u1", "Zoe", "z@x", "p1", "Pen", "Office", 12.0, day(1)),
        ("u2", None, "b@x", None, "Cup", None, None, None),
        ("u2", "Bob", None, None, None, None, None, None),
        ("u2", "Bob", None, None, None, None, 0.0, None),
        ("u2", "Bob", None, None, None, None, -0.0, None),
    ]
    return spark.createDataFrame(topic, schema), spark.createDataFrame(loads, schema)


def test_each_transaction_once(spark, arrivals):
    topic, loads = counted(arrivals[0], "topic"), counted(arrivals[1], "load")
    want = [
        ("u1", "Ann", "a@x", "p1", "Pen", "Office", 12.0, day(1), 2, 1),
        ("u2", "Bob", None, None, None, None, None, None, 0, 2),
        ("u2", "Bob", None, None, None, None, 0.0, None, 0, 2),
    ]
    once = consolidate(topic, loads)
    same_rows(rows_of(once), want)
    # Merging the same arrivals into the stored table changes nothing but the counts.
    again = rows_of(consolidate(once, loads, topic))
    same_rows(again, [(*row[:8], 2 * row[8], 2 * row[9]) for row in want])


def test_consolidated_counts_add_up(spark, small):
    found = consolidate_transactions(spark, small)
    total = found.agg(F.sum("topic_rows"), F.sum("load_rows"), F.count("*")).first()
    wanted = [enrich_topic_batch(spark, small).count(), bulk_load_csv(spark, small).count(), found.select(*TRANSACTION_KEY).distinct().count()]
    assert list(total) == wanted
