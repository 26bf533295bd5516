"""Hourly revenue per category from the topic stream, each hour released once, when it closes.

An hour of ``transaction_time`` closes two hours after its end, by publish
time.  Items published later are late.  Messages may also arrive out of
order: an hour is held until the newest publish time seen is ``disorder``
past its closing.

Every micro-batch reads what the one before left and writes its own folders,
so a batch that is run again after a failure replaces its own rows:

* ``open/batch=N``: sums of the hours still open after batch N,
* ``closed/batch=N``: the hours that batch N released,
* ``late/batch=N``: items of batch N that no hour takes any more,
* ``newest/batch=N``: the newest publish time seen so far.

Only open hours are carried on, so a batch costs the same however long the
stream has run.  ``open`` and ``newest`` folders before the last batch are
never read again and may be deleted.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txflow.operators.routing import ACCEPTED
from txflow.sources.tables import read_or_empty
from txflow.streaming.common import BATCH_COLUMN, start

HOUR = 3_600_000_000
CLOSE_AFTER = 2 * HOUR
REVENUE = "window_start timestamp, window_end timestamp, product_category string, transactions bigint, revenue double"
LATE = (
    "msg_id bigint, item_index int, product_category string, window_start timestamp, window_end timestamp, "
    "publish_time timestamp, late_by_seconds double"
)
NEWEST = "newest bigint"


def _write(rows: DataFrame, out_dir: str, table: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{out_dir}/{table}/{BATCH_COLUMN}={batch_id}")


def _left_by(spark: SparkSession, out_dir: str, table: str, batch_id: int, schema: str) -> DataFrame:
    return read_or_empty(spark, f"{out_dir}/{table}/{BATCH_COLUMN}={batch_id}", schema)


def _closing() -> Column:
    """When a row's hour closes, in microseconds."""
    return F.unix_micros("window_end") + F.lit(CLOSE_AFTER)


def hourly_writer(out_dir: str, disorder: timedelta):
    """foreachBatch function that adds a batch to the open hours and releases those that close."""
    slack = disorder // timedelta(microseconds=1)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = _left_by(spark, out_dir, "newest", batch_id - 1, NEWEST).first()
        before = previous.newest if previous else None
        items = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            seen = items.agg(F.max(F.unix_micros("publish_time"))).first()[0]
            newest = max((t for t in (before, seen) if t is not None), default=None)
            timed = items.where(F.col("hour").isNotNull()).select(
                "*", F.col("hour.start").alias("window_start"), F.col("hour.end").alias("window_end")
            )
            published = F.unix_micros("publish_time")
            released = F.lit(False) if before is None else _closing() <= F.lit(before - slack)
            taken = (published < _closing()) & ~released
            _write(
                timed.where(~taken).select(
                    "msg_id", "item_index", "product_category", "window_start", "window_end", "publish_time",
                    ((published - _closing()) / F.lit(1e6)).alias("late_by_seconds"),
                ),
                out_dir, "late", batch_id,
            )
            added = timed.where(taken).select(
                "window_start", "window_end", "product_category", F.lit(1).cast("bigint").alias("transactions"),
                F.col("amount").alias("revenue"),
            )
            sums = (
                _left_by(spark, out_dir, "open", batch_id - 1, REVENUE)
                .unionByName(added)
                .groupBy("window_start", "window_end", "product_category")
                .agg(F.sum("transactions").alias("transactions"), F.sum("revenue").alias("revenue"))
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
            closes = F.lit(False) if newest is None else _closing() <= F.lit(newest - slack)
            _write(sums.where(closes), out_dir, "closed", batch_id)
            _write(sums.where(~closes), out_dir, "open", batch_id)
            sums.unpersist()
            _write(spark.createDataFrame([(newest,)], NEWEST), out_dir, "newest", batch_id)
        finally:
            items.unpersist()

    return write


def hourly_items(routed: DataFrame) -> DataFrame:
    """What the report needs of each item; ``hour`` is NULL unless the item is accepted and has a time.

    Selected within the stream, so that joins and batches carry no other column:
    a batch's own plan can't drop columns from the stream's.
    """
    hour = F.when(F.col("outcome") == ACCEPTED, F.window("transaction_time", "1 hour")).alias("hour")
    return routed.select("msg_id", "item_index", "product_category", "publish_time", "amount", hour)


def start_category_revenue_hourly(
    routed: DataFrame,
    out_dir: str,
    checkpoint: str,
    disorder: timedelta = timedelta(minutes=10),
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the report on a routed stream; start it again with the same folders to go on where it stopped.

    ``disorder`` says how far behind the newest publish time a message may
    arrive.  One that comes after its hour was released goes to the late
    items, with a negative ``late_by_seconds`` if it was published in time.
    """
    return start(hourly_items(routed), hourly_writer(out_dir, disorder), checkpoint, processing_time)


def closed_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hours released so far, with the ``batch`` that released each."""
    return read_or_empty(spark, f"{out_dir}/closed", f"{REVENUE}, {BATCH_COLUMN} bigint")


def open_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """What the hours still open hold after the last batch."""
    last = read_or_empty(spark, f"{out_dir}/newest", f"{NEWEST}, {BATCH_COLUMN} bigint").agg(F.max(BATCH_COLUMN)).first()[0]
    return _left_by(spark, out_dir, "open", -1 if last is None else last, REVENUE)


def late_items(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accepted items that came too late for their hour."""
    return read_or_empty(spark, f"{out_dir}/late", f"{LATE}, {BATCH_COLUMN} bigint").drop(BATCH_COLUMN)
