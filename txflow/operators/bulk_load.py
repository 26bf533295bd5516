"""Positional bulk load of CSV load files into ``transaction_data``.

The first line of each file is skipped; later records bind by position to
the eight table columns, short records are padded with NULL, and a record is
refused for too many fields or a value that will not cast.  No lookup or
threshold applies.  The field count comes from the parsed record itself, so
pruning columns downstream can never hide a long record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.functions.csv_text import raw_fields, records, unquote
from txflow.functions.schema import Field, conform
from txflow.sources.csv_drops import is_load
from txflow.sources.warehouse import LOAD_COLUMN, REJECTS, append_transactions, read_rejects, table_dir, write_load

TRANSACTION_FIELDS = [
    Field("user_id"),
    Field("user_name"),
    Field("user_email"),
    Field("product_id"),
    Field("product_name"),
    Field("product_category"),
    Field("transaction_amount", "FLOAT"),
    Field("transaction_time", "TIMESTAMP"),
]


class BadRecords(ValueError):
    """Raised before writing when a load holds refused records."""


def checked_records(drops: DataFrame, schema: list[Field] = TRANSACTION_FIELDS) -> DataFrame:
    """Every record of the load files: ``path, record_no, field_count, reason`` and the typed columns."""
    files = drops.where(is_load(F.col("path"))).select(
        "path", F.slice(records(F.col("body")), 2, 2147483646).alias("_recs")
    )
    recs = files.select("path", F.posexplode("_recs").alias("_pos", "_rec"))
    parsed = recs.select(
        "path",
        (F.col("_pos") + 1).cast("bigint").alias("record_no"),
        F.transform(raw_fields(F.col("_rec")), unquote).alias("_values"),
    ).withColumn("field_count", F.size("_values").cast("int"))
    typed, reason = conform(F.col("_values"), F.col("field_count"), schema)
    return parsed.select("path", "record_no", "field_count", reason.alias("reason"), *typed)


def good_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(*[f.name for f in TRANSACTION_FIELDS])


def rejects(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select("path", "record_no", "field_count", "reason")


def bulk_load(
    spark: SparkSession, drops: DataFrame, tables_root: str, quarantine: bool = False, load_id: str | None = None
) -> tuple[int, DataFrame]:
    """Append the good records of the load files to ``transaction_data``.

    Without ``quarantine`` nothing is written when any record is refused
    (``BadRecords`` is raised first).  With it, good rows are appended and the
    refused records are written to the ``bulk_load_rejects`` table under the
    same load id.  Every call appends under a new load id; nothing
    deduplicates.  Returns (rows appended, the refused records of this load).
    """
    load_id = load_id or f"bulk-{uuid.uuid4().hex}"
    checked = checked_records(drops).persist()
    try:
        summary = checked.agg(
            F.count(F.when(F.col("reason").isNull(), 1)).alias("good"),
            F.count(F.col("reason")).alias("bad"),
        ).first()
        if summary["bad"] and not quarantine:
            raise BadRecords(f"{summary['bad']} refused records; nothing written")
        append_transactions(good_rows(checked), tables_root, load_id)
        write_load(rejects(checked), table_dir(tables_root, REJECTS), load_id)
    finally:
        checked.unpersist()
    refused = read_rejects(spark, tables_root, with_load=True)
    return summary["good"], refused.where(F.col(LOAD_COLUMN) == load_id).drop(LOAD_COLUMN)
