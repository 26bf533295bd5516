"""Per-key running totals and gap sessions that split hot keys.

A plain window partitioned by key puts every row of a key in one task.  Here
time is cut into buckets (an hour by default) and the windows run per
(key, bucket), so a key holding a third of all rows is spread over as many
tasks as it has buckets.  What crosses a bucket boundary is settled per key
on far fewer rows: the totals so far by one row for each bucket, and sessions
by joining those that the buckets hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txflow.session import materialize

DEFAULT_BUCKET_SECONDS = 3600
SESSION_FIELDS = ("session_start", "session_end", "transactions", "amount")


def _bucket(time: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(time)) / F.lit(seconds * 1_000_000)).cast("bigint")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def running_total(
    rows: DataFrame, key: str, time: str, value: str, out: str = "running_total", bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same key with time at or before this row's."""
    rows = materialize(rows.withColumn("_b", _bucket(time, bucket_seconds)))
    per_bucket = rows.groupBy(key, "_b").agg(F.sum(value).alias("_bsum"))
    offsets = per_bucket.select(
        key,
        "_b",
        F.coalesce(
            F.sum("_bsum").over(Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0.0),
        ).alias("_off"),
    )
    inside = Window.partitionBy(key, "_b").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = rows.withColumn("_in", F.sum(value).over(inside))
    return (
        _null_safe_join(with_local, offsets, [key, "_b"])
        .withColumn(out, F.col("_off") + F.col("_in"))
        .drop("_b", "_off", "_in")
    )


def gap_sessions(
    rows: DataFrame,
    key: str,
    time: str,
    value: str,
    gap_seconds: int,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Sessions per key: a row more than ``gap_seconds`` after the previous one starts a new session.

    Returns ``key, session_no (1-based), session_start, session_end, transactions, amount``.
    """
    sessions = merge_sessions(bucket_sessions(rows, key, time, value, gap_seconds, bucket_seconds), key, gap_seconds)
    return number_sessions(sessions, key)


def _opened(partition: list[str], start: str, reach: str, gap_seconds: int) -> Column:
    """Number of the session a row belongs to: one begins where ``start`` is over the gap past every ``reach`` before."""
    before = Window.partitionBy(*partition).orderBy(start).rowsBetween(Window.unboundedPreceding, -1)
    gap = F.unix_micros(start) - F.unix_micros(F.max(reach).over(before))
    return F.when(gap <= F.lit(gap_seconds * 1_000_000), 0).otherwise(1)


def _joined(intervals: DataFrame, partition: list[str], key: str, gap_seconds: int) -> DataFrame:
    opened = intervals.withColumn("_new", _opened(partition, "session_start", "session_end", gap_seconds))
    # By range, so that sessions with equal starts get one number in whatever order they come.
    so_far = Window.partitionBy(*partition).orderBy("session_start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return opened.withColumn("_no", F.sum("_new").over(so_far)).groupBy(*partition, "_no").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("transactions").alias("transactions"),
        F.sum("amount").alias("amount"),
    ).select(key, *SESSION_FIELDS)


def bucket_sessions(
    rows: DataFrame, key: str, time: str, value: str, gap_seconds: int, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Sessions as far as they lie within one bucket of time: a key's rows are spread over as many tasks as it has buckets."""
    points = rows.select(
        key,
        _bucket(time, bucket_seconds).alias("_b"),
        F.col(time).alias("session_start"),
        F.col(time).alias("session_end"),
        F.lit(1).cast("bigint").alias("transactions"),
        F.col(value).alias("amount"),
    )
    return _joined(points, [key, "_b"], key, gap_seconds)


def merge_sessions(sessions: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Join sessions of a key (``session_start, session_end, transactions, amount``) that lie within the gap of each other."""
    return _joined(sessions, [key], key, gap_seconds)


def number_sessions(sessions: DataFrame, key: str) -> DataFrame:
    """Add ``session_no``, from 1 on by start within each key."""
    number = F.row_number().over(Window.partitionBy(key).orderBy("session_start")).cast("int")
    return sessions.select(key, number.alias("session_no"), *SESSION_FIELDS)
