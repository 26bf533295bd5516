"""Exact nearest-rank percentiles per group, without collecting a group.

Values are first counted per (group, value); the count table is as large as
the number of distinct values, not the number of rows, so a group holding
most of the rows still fits a task.  A running count over the sorted
distinct values then finds, for each p, the smallest value v whose running
count reaches p% of the group: ``100 * running >= p * n``, in integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, group: str, value: str) -> DataFrame:
    return df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))


def nearest_rank(counts: DataFrame, group: str, value: str, percents: dict[str, int | float]) -> DataFrame:
    """From (group, value, _n) counts: one row per group.

    Columns: the group, ``transactions``, ``min_<value>``, ``max_<value>`` and
    each named percentile.
    """
    w = Window.partitionBy(group).orderBy(value)
    running = counts.withColumn("_run", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy(group))
    )
    aggs = [F.first("_total").alias("transactions"), F.min(value).alias(f"min_{value}"), F.max(value).alias(f"max_{value}")]
    for name, p in percents.items():
        aggs.append(F.min(F.when(F.col("_run") * 100 >= F.col("_total") * F.lit(p), F.col(value))).alias(name))
    return running.groupBy(group).agg(*aggs)
