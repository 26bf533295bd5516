"""Streaming reports over the topic.

Each ``start_*`` function takes the routed stream (``common.routed_stream``),
an output folder and a checkpoint folder, and returns the running query.
Started again with the same folders, after a stop or a failure, it goes on
with its state and counts nothing twice.  The matching ``read_*`` function
returns the result so far.  Each job function of (spark, folder) drains the
topic table once into new folders and returns the final result.

Windows and per-key state are Spark's state store; only the session job goes
on from its own output, because a late item may bridge two sessions.  A ``horizon`` such as ``"1 day"`` lets windows go once the newest
publish time is that far past them; messages arriving later are then ignored.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txflow.operators.routing import ACCEPTED, UNKNOWN_PRODUCT, UNKNOWN_USER
from txflow.operators.sequences import bucket_sessions, merge_sessions, number_sessions
from txflow.session import materialize, prepare
from txflow.sources.tables import TOPIC, read_product_lookup, read_table, read_user_lookup, table_path
from txflow.sources.topic import MESSAGE_SCHEMA
from txflow.streaming import hourly
from txflow.streaming.common import (
    drain,
    new_run_dir,
    read_latest,
    routed_stream,
    snapshot_lookups,
    start,
    topic_stream,
    update_log_writer,
)
from txflow.streaming.enrichment import run_enrichment

SESSION_GAP_SECONDS = 30 * 60
SESSION_GAP_MICROS = SESSION_GAP_SECONDS * 1_000_000
ALERT_MIN_ITEMS = 5
ERROR_RATES = "window_start timestamp, window_end timestamp, items bigint, rejected bigint"
ALERTS = "window_start timestamp, key_kind string, key string, items bigint"
USER_TOTALS = "user_id string, transactions bigint, total_amount double, last_time timestamp"


def _drained(
    spark: SparkSession, folder: str, name: str, begin: Callable[..., StreamingQuery], max_files_per_trigger: int | None, **options
) -> str:
    """Run a report over the whole topic of a folder of tables; returns its output folder."""
    prepare(spark)
    users, products = snapshot_lookups(spark, read_user_lookup(spark, folder), read_product_lookup(spark, folder))
    routed = routed_stream(spark, table_path(folder, TOPIC), users, products, max_files_per_trigger=max_files_per_trigger)
    run = new_run_dir(spark, name)
    out = os.path.join(run, "out")
    drain(begin(routed, out, os.path.join(run, "checkpoint"), **options))
    return out


# ---------------------------------------------------------------- enrichment


def enrich_topic_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the topic through the two-table enrichment stream into fresh tables; return transaction_data."""
    prepare(spark)
    run = new_run_dir(spark, "enrich")
    return run_enrichment(
        spark,
        table_path(folder, TOPIC),
        read_user_lookup(spark, folder),
        read_product_lookup(spark, folder),
        os.path.join(run, "tables"),
        os.path.join(run, "checkpoint"),
        max_files_per_trigger=max_files_per_trigger,
    )


# ---------------------------------------------------------------- windows


def _hourly(spark: SparkSession, folder: str, max_files_per_trigger: int | None) -> str:
    """Drain the topic into hourly revenue.  Files read in turn may lie in any order, so hours then stay open to the end."""
    disorder = timedelta(0)
    if max_files_per_trigger:
        times = F.unix_micros("publish_time")
        span = read_table(spark, folder, TOPIC).agg(F.max(times) - F.min(times)).first()[0]
        disorder = timedelta(microseconds=span or 0)
    return _drained(
        spark, folder, "category-hourly", hourly.start_category_revenue_hourly, max_files_per_trigger, disorder=disorder
    )


def stream_category_revenue_hourly(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly revenue per category by transaction time: hours that closed, and what the last open ones hold."""
    out = _hourly(spark, folder, max_files_per_trigger)
    return hourly.closed_hours(spark, out).drop("batch").unionByName(hourly.open_hours(spark, out))


def stream_late_items(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The accepted items the hourly category stream dropped as late, with how long after closing they came."""
    return hourly.late_items(spark, _hourly(spark, folder, max_files_per_trigger))


def start_error_rate_sliding(
    routed: DataFrame, out_dir: str, checkpoint: str, horizon: str | None = None, processing_time: str | None = None
) -> StreamingQuery:
    """Count items and rejected items over one-hour publish-time windows sliding every 15 minutes."""
    rows = routed.withWatermark("publish_time", horizon) if horizon else routed
    rates = (
        rows.groupBy(F.window("publish_time", "60 minutes", "15 minutes").alias("_w"))
        .agg(F.count(F.lit(1)).alias("items"), F.count(F.when(F.col("outcome") != ACCEPTED, 1)).alias("rejected"))
        .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "items", "rejected")
    )
    return start(rates, update_log_writer(out_dir), checkpoint, processing_time)


def read_error_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = read_latest(spark, out_dir, ["window_start"], ERROR_RATES)
    return latest.withColumn("reject_rate", F.col("rejected") / F.col("items"))


def stream_error_rate_sliding(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming rejection rate over one-hour publish-time windows sliding every 15 minutes."""
    return read_error_rates(spark, _drained(spark, folder, "error-rate", start_error_rate_sliding, max_files_per_trigger))


def start_unknown_key_alerts(
    routed: DataFrame, out_dir: str, checkpoint: str, horizon: str | None = None, processing_time: str | None = None
) -> StreamingQuery:
    """Write an alert when an unknown id reaches five items in an hour, and its new count whenever it grows."""
    rows = routed.withWatermark("publish_time", horizon) if horizon else routed
    user = F.col("outcome") == UNKNOWN_USER
    keyed = rows.where(F.col("outcome").isin(UNKNOWN_USER, UNKNOWN_PRODUCT)).select(
        "publish_time",
        F.when(user, F.lit("user")).otherwise(F.lit("product")).alias("key_kind"),
        F.coalesce(F.when(user, F.col("user_text")).otherwise(F.col("product_text")), F.lit("None")).alias("key"),
    )
    counts = (
        keyed.groupBy(F.window("publish_time", "1 hour").alias("_w"), "key_kind", "key")
        .agg(F.count(F.lit(1)).alias("items"))
        .where(F.col("items") >= ALERT_MIN_ITEMS)
        .select(F.col("_w.start").alias("window_start"), "key_kind", "key", "items")
    )
    return start(counts, update_log_writer(out_dir), checkpoint, processing_time)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, out_dir, ["window_start", "key_kind", "key"], ALERTS)


def stream_unknown_key_alerts(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming alerts: unknown user or product ids seen at least five times in an hour of publish time."""
    return read_alerts(spark, _drained(spark, folder, "unknown-alerts", start_unknown_key_alerts, max_files_per_trigger))


# ---------------------------------------------------------------- per-key state


def start_user_totals(routed: DataFrame, out_dir: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Keep each user's count, spend and latest time of accepted transactions."""
    totals = (
        routed.where(F.col("outcome") == ACCEPTED)
        .groupBy(F.col("user_key").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("amount").alias("total_amount"),
            F.max("transaction_time").alias("last_time"),
        )
    )
    return start(totals, update_log_writer(out_dir), checkpoint, processing_time)


def read_user_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, out_dir, ["user_id"], USER_TOTALS)


def stream_running_user_totals(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming per-user count, spend and latest time of accepted transactions, kept as state."""
    return read_user_totals(spark, _drained(spark, folder, "user-totals", start_user_totals, max_files_per_trigger))


def start_dedup_messages(
    messages: DataFrame, out_dir: str, checkpoint: str, horizon: str | None = None, processing_time: str | None = None
) -> StreamingQuery:
    """Pass each message id of a topic stream once, into the topic at ``out_dir``, also across restarts.

    By default every id ever seen is kept, which is exact for a topic read in
    any order; the state is spread over the shuffle partitions by id.  With
    ``horizon`` (e.g. ``"7 days"``) ids are forgotten that far behind the
    newest publish time, which bounds the state but drops rows arriving
    later than that - only for topics delivered roughly in publish order.
    """
    if horizon:
        passed = messages.withWatermark("publish_time", horizon).dropDuplicatesWithinWatermark(["msg_id"])
    else:
        passed = messages.dropDuplicates(["msg_id"])
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (
        passed.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def stream_dedup_messages(
    spark: SparkSession, folder: str, horizon: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The topic with each message id once; see :func:`start_dedup_messages`."""
    prepare(spark)
    run = new_run_dir(spark, "dedup")
    out = os.path.join(run, "topic")
    messages = topic_stream(spark, table_path(folder, TOPIC), max_files_per_trigger)
    drain(start_dedup_messages(messages, out, os.path.join(run, "checkpoint"), horizon))
    return spark.read.schema(MESSAGE_SCHEMA).parquet(out)


SESSION_OUT = "user_id string, session_start timestamp, session_end timestamp, transactions bigint, amount double"


def merge_intervals(starts, ends, counts, amounts, gap_micros: int = SESSION_GAP_MICROS):
    """Merge sessions and single transactions (as intervals) into gap sessions, vectorised.

    Sorted by start, an interval opens a new session when it starts more than
    ``gap_micros`` after the latest end seen so far; counts and amounts add
    up within a session.  Returns arrays (start, end, count, amount).
    """
    import numpy as np

    order = np.argsort(starts, kind="stable")
    s, e, c, a = starts[order], ends[order], counts[order], amounts[order]
    if len(s) == 0:
        return s, e, c, a
    reach = np.maximum.accumulate(e)
    opens = np.empty(len(s), dtype=bool)
    opens[0] = True
    opens[1:] = s[1:] - reach[:-1] > gap_micros
    first = np.flatnonzero(opens)
    return (
        s[first],
        np.maximum.reduceat(e, first),
        np.add.reduceat(c, first),
        np.add.reduceat(a, first),
    )


def sessions_writer(out_dir: str):
    """foreachBatch function that joins a batch's transactions with the sessions their users had before.

    All users of a batch are merged by one set of windows.  Only earlier
    batches are read, so a batch that is run again replaces its own rows.
    """
    append = update_log_writer(out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sessions = bucket_sessions(batch, "user_id", "transaction_time", "amount", SESSION_GAP_SECONDS)
        if batch_id:
            new = materialize(sessions)
            users = new.select(F.col("user_id").alias("_user")).distinct()
            known = read_latest(spark, out_dir, ["user_id"], SESSION_OUT, before=batch_id)
            sessions = new.unionByName(known.join(users, F.col("user_id").eqNullSafe(F.col("_user")), "left_semi"))
        append(merge_sessions(sessions, "user_id", SESSION_GAP_SECONDS), batch_id)

    return write


def start_user_sessions(routed: DataFrame, out_dir: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Keep each user's sessions, split by gaps over 30 minutes; late items may extend or join sessions."""
    rows = routed.where((F.col("outcome") == ACCEPTED) & F.col("transaction_time").isNotNull())
    rows = rows.select(F.col("user_key").alias("user_id"), "transaction_time", "amount")
    return start(rows, sessions_writer(out_dir), checkpoint, processing_time)


def read_user_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    return number_sessions(read_latest(spark, out_dir, ["user_id"], SESSION_OUT), "user_id")


def stream_user_sessions(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming 30-minute-gap sessions per user; late items may extend or join sessions."""
    return read_user_sessions(spark, _drained(spark, folder, "sessions", start_user_sessions, max_files_per_trigger))
