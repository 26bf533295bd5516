"""Streaming reports stopped half way and started again: nothing counted twice, every hour released once."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from helpers import rows_of, same_rows
from txflow.plans import analytics
from txflow.sources.tables import read_product_lookup, read_user_lookup
from txflow.streaming import hourly, jobs
from txflow.streaming.common import drain, routed_stream, snapshot_lookups, topic_stream


@pytest.fixture(scope="module")
def halves(spark, small):
    """The topic's messages before and after the middle of its publish times."""
    topic = spark.read.parquet(os.path.join(small, "topic_messages.parquet"))
    middle = topic.agg(F.expr("median(unix_micros(publish_time))")).first()[0]
    early = F.unix_micros("publish_time") < F.lit(middle)
    return topic.where(early), topic.where(~early)


@pytest.fixture(scope="module")
def lookups(spark, small):
    return snapshot_lookups(spark, read_user_lookup(spark, small), read_product_lookup(spark, small))


def run_in_two_parts(spark, halves, lookups, workdir, begin, **options):
    """Start a report on the first half, then again on both with the same folders; returns the output folder."""
    topic, out, checkpoint = (os.path.join(workdir, name) for name in ("topic", "out", "checkpoint"))
    for half in halves:
        half.coalesce(1).write.mode("append").parquet(topic)
        drain(begin(routed_stream(spark, topic, *lookups), out, checkpoint, **options))
    drain(begin(routed_stream(spark, topic, *lookups), out, checkpoint, **options))
    return out


def test_each_hour_is_released_once(spark, small, halves, lookups, workdir):
    out = run_in_two_parts(
        spark, halves, lookups, workdir, hourly.start_category_revenue_hourly, disorder=timedelta(0)
    )
    closed, still_open = hourly.closed_hours(spark, out), hourly.open_hours(spark, out)
    assert [r.batch for r in closed.select("batch").distinct().orderBy("batch").collect()] == [0, 1]
    assert closed.groupBy("window_start", "product_category").count().where("count > 1").isEmpty()
    newest = halves[1].agg(F.max("publish_time")).first()[0]
    closing = F.col("window_end") + F.expr("INTERVAL 2 HOURS")
    assert closed.where(closing > F.lit(newest)).isEmpty()
    assert still_open.where(closing <= F.lit(newest)).isEmpty()
    same_rows(rows_of(closed.drop("batch").unionByName(still_open)), rows_of(jobs.stream_category_revenue_hourly(spark, small)))
    same_rows(rows_of(hourly.late_items(spark, out)), rows_of(jobs.stream_late_items(spark, small)))


def test_messages_after_their_hour_was_released_are_reported(spark, halves, lookups, workdir):
    out = run_in_two_parts(
        spark, halves[::-1], lookups, workdir, hourly.start_category_revenue_hourly, disorder=timedelta(0)
    )
    closed = hourly.closed_hours(spark, out)
    assert closed.groupBy("window_start", "product_category").count().where("count > 1").isEmpty()
    assert not hourly.late_items(spark, out).where("late_by_seconds < 0").isEmpty()


def test_user_totals_go_on_after_a_restart(spark, small, halves, lookups, workdir):
    out = run_in_two_parts(spark, halves, lookups, workdir, jobs.start_user_totals)
    want = analytics.user_spend_summary(spark, small).select("user_id", "transactions", "total_amount", "last_time")
    same_rows(rows_of(jobs.read_user_totals(spark, out)), rows_of(want))


def test_sessions_go_on_after_a_restart(spark, small, halves, lookups, workdir):
    out = run_in_two_parts(spark, halves, lookups, workdir, jobs.start_user_sessions)
    sessions = jobs.read_user_sessions(spark, out)
    same_rows(rows_of(sessions), rows_of(analytics.user_sessions(spark, small), sessions.columns))


def test_a_late_item_joins_sessions_and_a_repeated_batch_replaces_itself(spark, workdir):
    def batch(*minutes, user="u"):
        return spark.createDataFrame([(user, m * 60, 1.0) for m in minutes], "user_id string, s long, amount double").select(
            "user_id", F.timestamp_seconds("s").alias("transaction_time"), "amount"
        )

    write = jobs.sessions_writer(os.path.join(workdir, "out"))
    write(batch(0, 10, 60).unionByName(batch(0, user=None)), 0)
    write(batch(500), 1)
    for _ in range(2):
        write(batch(35).unionByName(batch(20, user=None)), 2)
    found = jobs.read_user_sessions(spark, os.path.join(workdir, "out")).orderBy("user_id", "session_no").collect()
    assert [(r.user_id, r.session_no, r.transactions) for r in found] == [(None, 1, 2), ("u", 1, 4), ("u", 2, 1)]


@pytest.mark.parametrize("report", ["late items", "revenue"])
def test_hourly_stream_carries_no_column_it_does_not_need(spark, lookups, small, workdir, monkeypatch, report):
    started = []
    monkeypatch.setattr(hourly, "start", lambda stream, *rest: started.append(stream))
    routed = routed_stream(spark, os.path.join(small, "topic_messages.parquet"), *lookups)
    hourly.start_category_revenue_hourly(routed, workdir, workdir)
    read = {"late items": {"msg_id", "item_index", "publish_time"}, "revenue": {"product_category", "amount", "hour"}}
    assert read[report] <= set(started[0].columns)
    assert not {"item", "item_text", "user_name", "user_email", "product_name"} & set(started[0].columns)


@pytest.mark.parametrize("horizon", [None, "1 day"])
def test_windows_go_on_after_a_restart(spark, small, halves, lookups, workdir, horizon):
    rates = run_in_two_parts(
        spark, halves, lookups, os.path.join(workdir, "rates"), jobs.start_error_rate_sliding, horizon=horizon
    )
    same_rows(rows_of(jobs.read_error_rates(spark, rates)), rows_of(jobs.stream_error_rate_sliding(spark, small)))
    alerts = run_in_two_parts(
        spark, halves, lookups, os.path.join(workdir, "alerts"), jobs.start_unknown_key_alerts, horizon=horizon
    )
    same_rows(rows_of(jobs.read_alerts(spark, alerts)), rows_of(jobs.stream_unknown_key_alerts(spark, small)))


def test_repeats_stay_out_after_a_restart(spark, halves, workdir):
    topic, out, checkpoint = (os.path.join(workdir, name) for name in ("topic", "out", "checkpoint"))
    for part in (*halves, halves[0]):
        part.write.mode("append").parquet(topic)
        drain(jobs.start_dedup_messages(topic_stream(spark, topic), out, checkpoint))
    same_rows(rows_of(spark.read.parquet(out)), rows_of(halves[0].unionByName(halves[1]).dropDuplicates(["msg_id"])))
