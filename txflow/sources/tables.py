"""Reading the stored tables of the flow.

Every table is a Parquet dataset under one folder; callers pass the folder,
the library names no location of its own.  Reads select only the columns a
job needs so that Parquet column pruning applies.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TOPIC = "topic_messages"
USER_LOOKUP = "user_lookup"
PRODUCT_LOOKUP = "product_lookup"
CSV_FILES = "csv_files"
API_RESPONSES = "api_responses"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, on whatever storage the path names; no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when it yields fewer splits than there are cores.

    A large table already has many more splits than cores and is left as it
    is (no shuffle); a small table stored as one row group would otherwise
    decode in a single task.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without direct access to the cluster context (Spark Connect)
        # leave the scan as it is.
        return df
    return df.repartition(cores) if splits < cores else df


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages: ``msg_id BIGINT, publish_time TIMESTAMP, value BINARY``."""
    return spread(read_table(spark, folder, TOPIC).select("msg_id", "publish_time", "value"))


def read_user_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, USER_LOOKUP).select("user_id", "user_name", "user_email")


def read_product_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCT_LOOKUP).select("product_id", "product_name", "product_category")


def read_user_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The user lookup as each start of the enrichment stream read it."""
    return read_table(spark, folder, "user_lookup_snapshots").select("started_at", "user_id", "user_name", "user_email")


def read_product_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The product lookup as each start of the enrichment stream read it."""
    return read_table(spark, folder, "product_lookup_snapshots").select("started_at", "product_id", "product_name", "product_category")


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """CSV drops, one row per file; parsing a file is per-row work, so few splits are spread."""
    return spread(read_table(spark, folder, CSV_FILES).select("path", "modified_at", "body"))


def read_api_responses(spark: SparkSession, folder: str) -> DataFrame:
    """API fetch log, one row per fetch; bodies are parsed per row, so few splits are spread."""
    return spread(read_table(spark, folder, API_RESPONSES))
