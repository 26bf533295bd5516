"""Records of a folder of delimited text files, with large files split although quoted fields may hold line breaks.

Spark reads the files line by line, many splits to a file.  Whether a line begins
inside a quoted field depends on all lines before it, but what a line *does* is
one of few things: it leaves an open quote as it was, turns it round, or ends in
one state whatever came before.  These add up, first within each split and then
over the few splits of a file, so no task ever needs a whole file.  Most lines are
records by themselves; only lines that share a quoted field are brought together.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txflow.functions.csv_text import left_open, raw_fields, records, unquote
from txflow.session import materialize


def relative_path(folder: str) -> Column:
    """The path of the file that a row comes from, as seen from ``folder``."""
    full = F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B"))
    inner = re.escape(re.sub(r"^[a-z0-9]+:(//[^/]*)?", "", folder).strip("/"))
    return F.regexp_extract(full, rf"/{inner}/(.*)$", 1)


def with_open_quotes(rows: DataFrame, order, turns: str, ends: str) -> DataFrame:
    """Adds ``turned`` and ``fixed``: after each row a quote is open if ``coalesce(fixed, state before the first row) + turned`` is odd.

    ``turns`` is 1 where a row turns the state round, ``ends`` the state that a row leaves in any case, or NULL.
    """
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    counted = rows.withColumn("turned", F.sum(turns).over(so_far))
    return counted.withColumn("fixed", F.last((F.col(ends) + F.col("turned")) % 2, ignorenulls=True).over(so_far))


def marked_lines(spark: SparkSession, folder: str, delimiter: str) -> DataFrame:
    """``path, block, at, line`` of all lines, whether a quote is open before and after each, and its place among the record starts.

    A record begins in ``begin.block`` as its ``begin.no``-th.
    """
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
    lines = text.select(
        relative_path(folder).alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"),
    )
    outside, inside = left_open(F.col("line"), delimiter).cast("int"), left_open(F.concat(F.lit('"'), "line"), delimiter).cast("int")
    lines = lines.withColumn("_outside", outside).withColumn("_inside", inside)
    lines = lines.withColumn("_turns", F.greatest(F.col("_outside") - F.col("_inside"), F.lit(0)))
    lines = lines.withColumn("_ends", F.when(F.col("_outside") == F.col("_inside"), F.col("_outside")))
    in_block = Window.partitionBy("path", "block").orderBy("at")
    lines = with_open_quotes(lines, in_block, "_turns", "_ends").withColumnsRenamed({"turned": "_turned", "fixed": "_fixed"})

    # One row for each split, and the state in which it begins.
    blocks = lines.groupBy("path", "block").agg(F.max(F.struct("at", "_fixed", "_turned")).alias("_last"))
    blocks = blocks.withColumn("_ends", (F.col("_last._fixed") + F.col("_last._turned")) % 2)
    blocks = blocks.withColumn("_turns", F.when(F.col("_ends").isNull(), F.col("_last._turned")).otherwise(0))
    by_file = Window.partitionBy("path").orderBy("block")
    after = (F.coalesce("fixed", F.lit(0)) + F.col("turned")) % 2
    blocks = with_open_quotes(blocks, by_file, "_turns", "_ends").withColumn("_after", after)
    blocks = blocks.select("path", "block", F.coalesce(F.lag("_after").over(by_file), F.lit(0)).alias("_first"))

    lines = lines.join(blocks, ["path", "block"])
    lines = lines.withColumn("open_after", (F.coalesce("_fixed", "_first") + F.col("_turned")) % 2 == 1)
    lines = lines.withColumn("open_before", F.coalesce(F.lag("open_after").over(in_block), F.col("_first") == 1))
    starts = F.sum(F.when(F.col("open_before"), 0).otherwise(1)).over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    return lines.select("path", "block", "at", "line", "open_before", "open_after", starts.alias("no"))


def folder_records(spark: SparkSession, folder: str, delimiter: str = ",") -> DataFrame:
    """``path, record_no, values`` of every record below the first one of each file, in all files of ``folder`` and its subfolders.

    ``path`` is relative to the folder, ``record_no`` counts from 1 without blank
    lines, and empty fields are NULL.  A quoted field that is never closed reaches
    to the end of its file, without the file's last line break.
    """
    lines = materialize(marked_lines(spark, folder, delimiter))
    alone = ~F.col("open_before") & ~F.col("open_after")
    single = lines.where(alone).select("path", "block", "no", F.col("line").alias("text"))
    # Lines before the first start of a split go on with the last record of the splits before.
    by_file = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begun = lines.groupBy("path", "block").agg(F.max("no").alias("_starts"))
    begin = F.when(F.col("_starts") > 0, F.struct("block", F.col("_starts").alias("no")))
    begun = begun.select("path", "block", F.last(begin, ignorenulls=True).over(by_file).alias("_before"))
    parts = lines.where(~alone).join(begun, ["path", "block"])
    own = F.when(F.col("no") > 0, F.struct("block", "no")).otherwise(F.col("_before"))
    together = parts.groupBy("path", own.alias("begin")).agg(F.array_sort(F.collect_list(F.struct("block", "at", "line"))).alias("lines"))
    joined = together.select("path", "begin.block", "begin.no", F.array_join(F.transform("lines", lambda x: x["line"]), "\n").alias("text"))

    found = materialize(single.unionByName(joined).select("path", "block", "no", records(F.col("text"), delimiter).alias("records")))
    before = F.coalesce(F.sum("_n").over(by_file), F.lit(0))
    sizes = found.groupBy("path", "block").agg(F.sum(F.size("records")).alias("_n")).select("path", "block", before.alias("_earlier"))
    in_block = Window.partitionBy("path", "block").orderBy("no").rowsBetween(Window.unboundedPreceding, -1)
    counted = found.withColumn("_inner", F.coalesce(F.sum(F.size("records")).over(in_block), F.lit(0))).join(sizes, ["path", "block"])
    each = counted.select("path", (F.col("_earlier") + F.col("_inner")).alias("_base"), F.posexplode("records").alias("_pos", "record"))
    values = F.transform(raw_fields(F.col("record"), delimiter), unquote).alias("values")
    return each.select("path", (F.col("_base") + F.col("_pos")).cast("bigint").alias("record_no"), values).where("record_no > 0")
