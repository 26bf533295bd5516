"""Distributed ordering helpers.

``global_row_number`` numbers the rows of a DataFrame 1..n in a total order
without a single-partition window: rows are range-partitioned on the order
and sorted inside each partition, their position inside the partition comes
from ``monotonically_increasing_id`` (partition id in the upper bits, row
position in the lower 33), and each partition is shifted by the row counts
of the partitions before it (one row per partition, broadcast back).  The
ordered rows are stored first: Spark samples the range bounds anew each time a
plan runs, and sizes and positions must come from the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txflow.session import materialize

_LOW_BITS = (1 << 33) - 1


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (which must be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )
