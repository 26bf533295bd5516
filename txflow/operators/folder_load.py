"""Load a folder of delimited text files into a table that a schema file declares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.functions.schema import Field, conform, read_schema
from txflow.session import materialize, prepare
from txflow.sources.delimited import folder_records
from txflow.sources.warehouse import write_load


def conformed(records: DataFrame, schema: list[Field]) -> DataFrame:
    """``path, record_no, reason`` and the schema's columns, which are NULL where a record is refused for a ``reason``."""
    typed, reason = conform(F.col("values"), F.size("values"), schema)
    checked = records.select("path", "record_no", reason.alias("reason"), F.struct(*typed).alias("row"))
    return checked.select("path", "record_no", "reason", *[F.when(F.col("reason").isNull(), F.col(f"row.{f.name}")).alias(f.name) for f in schema])


def load_folder(
    spark: SparkSession, folder: str, schema_path: str, table_path: str, delimiter: str = ",", load_id: str | None = None
) -> DataFrame:
    """Append the records of all files to the Parquet table at ``table_path``, and return every record with its ``reason`` if refused.

    The schema file gives the columns' names, types and modes; fields bind to
    them by position, and the first record of each file is its header.  A
    ``load_id`` that is used again replaces the rows of its earlier load.
    """
    prepare(spark)
    schema = read_schema(spark, schema_path)
    checked = materialize(conformed(folder_records(spark, folder, delimiter), schema))
    loaded = checked.where(F.col("reason").isNull()).select(*[f.name for f in schema])
    write_load(loaded, table_path, load_id or f"files-{uuid.uuid4().hex}")
    return checked
