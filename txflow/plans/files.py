"""Jobs over the CSV drops: export scan, file audit and the positional bulk load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txflow.operators.bulk_load import checked_records, good_rows, rejects
from txflow.session import prepare
from txflow.sources.csv_drops import export_records, file_audit
from txflow.sources.tables import read_csv_files


def csv_export_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Export records as text, each named by its own file's header."""
    prepare(spark)
    return export_records(read_csv_files(spark, folder))


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per dropped file: header, record count, short and long records."""
    prepare(spark)
    return file_audit(read_csv_files(spark, folder))


def bulk_load_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The rows a bulk load of the load files appends: every good record, typed."""
    prepare(spark)
    return good_rows(checked_records(read_csv_files(spark, folder)))


def bulk_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The load-file records a bulk load refuses, with file, position, field count and reason."""
    prepare(spark)
    return rejects(checked_records(read_csv_files(spark, folder)))
