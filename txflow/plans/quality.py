"""Data-quality reports on the raw inputs: lookup keys and columns, topic repeats, hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.operators.decode import decode_items
from txflow.operators.lookups import PRODUCTS, USERS, Lookup
from txflow.operators.routing import record_fields
from txflow.session import materialize, prepare
from txflow.sources.tables import read_product_lookup, read_topic, read_user_lookup

def _duplicate_keys(table: DataFrame, lookup: Lookup) -> DataFrame:
    pair = F.struct(*[F.col(a) for a in lookup.attributes])
    per_key = table.groupBy(F.col(lookup.key).alias("key")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(pair).alias("versions")
    )
    return per_key.where(F.col("rows") > 1).select(F.lit(lookup.name).alias("lookup"), "key", "rows", "versions")


def lookup_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup keys with more than one row and their number of distinct attribute versions."""
    prepare(spark)
    return _duplicate_keys(read_user_lookup(spark, folder), USERS).unionByName(
        _duplicate_keys(read_product_lookup(spark, folder), PRODUCTS)
    )


def _column_profile(table: DataFrame, lookup: Lookup) -> DataFrame:
    columns = (lookup.key, *lookup.attributes)
    long = table.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    )
    stripped = F.regexp_replace("value", r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    blank = F.col("value").isNotNull() & (stripped == "")
    padded = F.col("value").isNotNull() & (stripped != "") & (stripped != F.col("value"))
    return long.groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.count(F.when(blank, 1)).alias("blank"),
        F.count(F.when(padded, 1)).alias("padded"),
        F.count_distinct("value").alias("distinct_values"),
    ).select(F.lit(lookup.name).alias("lookup"), "column", "rows", "nulls", "blank", "padded", "distinct_values")


def lookup_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per lookup column: rows, NULLs, blank and padded values, distinct values."""
    prepare(spark)
    return _column_profile(read_user_lookup(spark, folder), USERS).unionByName(
        _column_profile(read_product_lookup(spark, folder), PRODUCTS)
    )


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids delivered more than once."""
    prepare(spark)
    per_id = read_topic(spark, folder).groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("publish_time").alias("publish_time")
    )
    return per_id.where(F.col("deliveries") > 1)


def duplicate_message_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Identical payloads under different message ids.

    Payloads are grouped by SHA-256 and length, so their bytes never leave the scan.
    """
    prepare(spark)
    payloads = read_topic(spark, folder).select(
        F.sha2("value", 256).alias("digest"), F.octet_length("value").cast("int").alias("value_bytes"), "msg_id", "publish_time"
    )
    per_value = payloads.groupBy("digest", "value_bytes").agg(
        F.min("msg_id").alias("first_msg_id"),
        F.count_distinct("msg_id").alias("msg_ids"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish"),
    )
    return per_value.where(F.col("msg_ids") > 1).select(
        "first_msg_id", "msg_ids", "deliveries", "first_publish", "last_publish", "value_bytes"
    )


def hot_key_share(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """User and product ids carried by at least ``min_share`` of well-formed items.

    Counts per (kind, key) combine map-side; the number of well-formed items
    comes from the same counts (the NULL-key groups included), checkpointed
    once, so the topic is read once.
    """
    prepare(spark)
    items = record_fields(decode_items(read_topic(spark, folder)).where(~F.col("malformed")))
    keyed = items.select(
        F.inline(
            F.array(
                F.struct(F.lit("user").alias("key_kind"), F.col("user_text").alias("key")),
                F.struct(F.lit("product").alias("key_kind"), F.col("product_text").alias("key")),
            )
        )
    )
    counts = materialize(keyed.groupBy("key_kind", "key").agg(F.count(F.lit(1)).alias("items")))
    total = counts.where(F.col("key_kind") == "user").agg(F.sum("items").alias("_n")).withColumn("_one", F.lit(1))
    return (
        counts.where(F.col("key").isNotNull())
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .where(F.col("items") >= F.lit(min_share) * F.col("_n"))
        .select("key_kind", "key", "items", (F.col("items") / F.col("_n")).alias("share"))
    )
