"""The enrichment run over the whole topic, and its direct views.

``routed_items`` is the shared plan: read the topic once, decode items,
probe the collapsed user and product lookups, and route each item.  The jobs
below are projections or filters of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.operators.decode import decode_items, decode_messages as decode
from txflow.operators.lookups import PRODUCTS, USERS, collapse, lookup_side
from txflow.operators.routing import (
    DEFAULT_THRESHOLD,
    OUTCOMES,
    UNKNOWN_PRODUCT,
    UNKNOWN_USER,
    error_rows,
    route,
    transaction_rows,
)
from txflow.session import prepare
from txflow.sources.tables import read_product_lookup, read_topic, read_user_lookup


def user_lookup_collapse(spark: SparkSession, folder: str) -> DataFrame:
    """The user lookup reduced to one row per user id (NULL included), greatest attribute pair winning."""
    prepare(spark)
    return collapse(read_user_lookup(spark, folder), USERS)


def product_lookup_collapse(spark: SparkSession, folder: str) -> DataFrame:
    """The product lookup reduced to one row per product id (NULL included), greatest attribute pair winning."""
    prepare(spark)
    return collapse(read_product_lookup(spark, folder), PRODUCTS)


def lookup_sides(spark: SparkSession, folder: str, max_broadcast_rows: int | None = None):
    """Collapsed user and product lookups, each broadcast only if within the row bound."""
    prepare(spark)
    users = lookup_side(read_user_lookup(spark, folder), USERS, max_broadcast_rows)
    products = lookup_side(read_product_lookup(spark, folder), PRODUCTS, max_broadcast_rows)
    return users, products


def routed_items(spark: SparkSession, folder: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every item of the topic with its enrichment and outcome."""
    prepare(spark)
    users, products = lookup_sides(spark, folder)
    return route(decode_items(read_topic(spark, folder)), users, products, threshold)


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic message as items: one per JSON record, array element or malformed payload."""
    prepare(spark)
    return decode(read_topic(spark, folder))


def route_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every item with exactly one outcome by the ordered rules."""
    return routed_items(spark, folder).select("msg_id", "publish_time", "item_index", "item_text", "outcome")


def enrich_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-formed item with its lookup attributes and hit flags, before any rule rejects it."""
    prepare(spark)
    users, products = lookup_sides(spark, folder)
    items = decode_items(read_topic(spark, folder)).where(~F.col("malformed"))
    return route(items, users, products).select(
        "msg_id",
        "item_index",
        F.col("user_text").alias("user_id"),
        F.col("product_text").alias("product_id"),
        "user_hit",
        "user_name",
        "user_email",
        "product_hit",
        "product_name",
        "product_category",
    )


def _ids_as_text(df: DataFrame) -> DataFrame:
    return df.select(
        "msg_id",
        "item_index",
        F.coalesce(F.col("user_text"), F.lit("None")).alias("user_id"),
        F.coalesce(F.col("product_text"), F.lit("None")).alias("product_id"),
    )


def unknown_users(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed items whose user id matches no user lookup key."""
    return _ids_as_text(routed_items(spark, folder).where(F.col("outcome") == UNKNOWN_USER))


def unknown_products(spark: SparkSession, folder: str) -> DataFrame:
    """Items with a known user whose product id matches no product lookup key."""
    return _ids_as_text(routed_items(spark, folder).where(F.col("outcome") == UNKNOWN_PRODUCT))


def enrich_topic_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The ``transaction_data`` rows of one batch run over the whole topic."""
    return transaction_rows(routed_items(spark, folder))


def error_log_entries(spark: SparkSession, folder: str, clock: Column | None = None) -> DataFrame:
    """The ``error_logs`` rows of one batch run over the whole topic."""
    return error_rows(routed_items(spark, folder), clock)


def outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Items per outcome, all six outcomes listed (0 included).

    The counts have at most one row per outcome, so broadcasting them is bounded.
    """
    counts = routed_items(spark, folder).groupBy("outcome").agg(F.count(F.lit(1)).alias("items"))
    names = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return names.join(F.broadcast(counts), "outcome", "left").select(
        "outcome", F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items")
    )

