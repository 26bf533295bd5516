"""The two output tables, ``transaction_data`` and ``error_logs``, as Parquet folders.

Every write lands in its own ``load_id`` partition and replaces only that
partition, also when it has no rows.  A retried write with the same load
id therefore replaces its earlier attempt instead of adding rows twice, while
writes with new load ids only ever append.  Readers never see ``load_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from txflow.sources.tables import read_or_empty

LOAD_COLUMN = "load_id"
#: How the ids of loads begin that stand for several others.
MERGED = "merged-"

TRANSACTION_SCHEMA = (
    "user_id string, user_name string, user_email string, product_id string, product_name string, "
    "product_category string, transaction_amount double, transaction_time timestamp"
)
ERROR_SCHEMA = "error_message string, original_record string, error_time timestamp"
REJECT_SCHEMA = "path string, record_no bigint, field_count int, reason string"

TRANSACTION_DATA = "transaction_data"
ERROR_LOGS = "error_logs"
REJECTS = "bulk_load_rejects"


def table_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the write if any of ``columns`` is NULL in some row."""
    checked = [
        F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL in required column {c}"))).otherwise(F.col(c)).alias(c)
        if c in columns
        else F.col(c)
        for c in df.columns
    ]
    return df.select(*checked)


def write_load(df: DataFrame, path: str, load_id: str) -> None:
    """Write ``df`` as the ``load_id`` partition of the table at ``path`` (replacing only that partition)."""
    df.write.mode("overwrite").parquet(f"{path}/{LOAD_COLUMN}={load_id}")


def append_transactions(df: DataFrame, root: str, load_id: str) -> None:
    write_load(df.select(*[c.split()[0] for c in TRANSACTION_SCHEMA.split(", ")]), table_dir(root, TRANSACTION_DATA), load_id)


def append_errors(df: DataFrame, root: str, load_id: str) -> None:
    rows = require_not_null(df.select("error_message", "original_record", "error_time"), ["error_message", "original_record", "error_time"])
    write_load(rows, table_dir(root, ERROR_LOGS), load_id)


def merges_dir(path: str) -> str:
    """Beside a table: the records of which merged loads stand for which others."""
    return f"{path}_merges"


def merge_records(spark: SparkSession, path: str) -> list[Row]:
    """``merged, replaced`` loads of the table at ``path``; a row for each merged load, as in the table's own listing."""
    return read_or_empty(spark, merges_dir(path), "merged string, replaced string").collect()


def live_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table's rows with their ``load_id``, without replaced loads and merged ones that aren't published (yet)."""
    rows = read_or_empty(spark, path, f"{schema}, {LOAD_COLUMN} string")
    records, load = merge_records(spark, path), F.col(LOAD_COLUMN)
    published, replaced = {r["merged"] for r in records}, {r["replaced"] for r in records}
    # Conditions on the partition column alone: other loads' files are not opened.
    rows = rows.where(~load.startswith(MERGED) | load.isin(list(published)))
    return rows.where(~load.isin(list(replaced))) if replaced else rows


def _read(spark: SparkSession, path: str, schema: str, with_load: bool) -> DataFrame:
    df = live_rows(spark, path, schema)
    return df if with_load else df.drop(LOAD_COLUMN)


def read_transactions(spark: SparkSession, root: str, with_load: bool = False) -> DataFrame:
    return _read(spark, table_dir(root, TRANSACTION_DATA), TRANSACTION_SCHEMA, with_load)


def read_errors(spark: SparkSession, root: str, with_load: bool = False) -> DataFrame:
    return _read(spark, table_dir(root, ERROR_LOGS), ERROR_SCHEMA, with_load)


def read_rejects(spark: SparkSession, root: str, with_load: bool = False) -> DataFrame:
    return _read(spark, table_dir(root, REJECTS), REJECT_SCHEMA, with_load)
