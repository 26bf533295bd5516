"""Reports over routed items and accepted transactions.

Every job starts from the shared enrichment plan (one scan of the topic) and
ends in aggregations that combine map-side, so hot users, products or
categories are reduced before any shuffle.  Global orderings use
``global_row_number`` rather than a one-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txflow.functions.records import utc_date
from txflow.operators.baskets import bought_together
from txflow.operators.quantiles import nearest_rank, value_counts
from txflow.operators.ranking import global_row_number
from txflow.operators.routing import (
    ACCEPTED,
    AMOUNT_NOT_NUMERIC,
    BELOW_THRESHOLD,
    UNKNOWN_PRODUCT,
    UNKNOWN_USER,
)
from txflow.operators.sequences import gap_sessions, running_total
from txflow.plans.enrichment import routed_items
from txflow.session import materialize

SESSION_GAP_SECONDS = 30 * 60
CANDIDATE_THRESHOLDS = (0.0, 5.0, 10.0, 20.0, 50.0, 100.0)


def accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows with their item identity: transaction_data columns plus msg_id, item_index, publish_time."""
    routed = routed_items(spark, folder).where(F.col("outcome") == ACCEPTED)
    return routed.select(
        "msg_id",
        "item_index",
        "publish_time",
        F.col("user_key").alias("user_id"),
        "user_name",
        "user_email",
        F.col("product_key").alias("product_id"),
        "product_name",
        "product_category",
        F.col("amount").alias("transaction_amount"),
        "transaction_time",
    )


def _cents(c):
    return F.round(c, 2)


# ---------------------------------------------------------------- outcomes


def error_counts_by_reason_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected items per UTC publish day and rejection outcome."""
    rejected = routed_items(spark, folder).where(F.col("outcome") != ACCEPTED)
    return rejected.groupBy(utc_date(F.col("publish_time")).alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("items")
    )


def hourly_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Items per UTC publish hour with accepted, rejected and the rejection rate."""
    routed = routed_items(spark, folder)
    counts = routed.groupBy(F.date_trunc("hour", "publish_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("outcome") == ACCEPTED, 1)).alias("accepted"),
    )
    return counts.select(
        "hour",
        "items",
        "accepted",
        (F.col("items") - F.col("accepted")).alias("rejected"),
        ((F.col("items") - F.col("accepted")) / F.col("items")).alias("reject_rate"),
    )


def _ranked_unknown(spark: SparkSession, folder: str, outcome: str, id_col: str, key_name: str) -> DataFrame:
    rows = routed_items(spark, folder).where(F.col("outcome") == outcome)
    per_id = materialize(
        rows.groupBy(F.coalesce(F.col(id_col), F.lit("None")).alias(key_name)).agg(
            F.count(F.lit(1)).alias("items"),
            F.count_distinct("msg_id").alias("distinct_messages"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
    )
    ranked = global_row_number(per_id, [F.col("items").desc(), F.col(key_name).asc()])
    return ranked.select("rank", key_name, "items", "distinct_messages", "first_seen", "last_seen")


def unknown_user_ids_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Every user id missing from the user lookup, ranked by how many items carry it (ties by id)."""
    return _ranked_unknown(spark, folder, UNKNOWN_USER, "user_text", "user_id")


def unknown_product_ids_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Every product id missing from the product lookup for known users, ranked by how many items carry it."""
    return _ranked_unknown(spark, folder, UNKNOWN_PRODUCT, "product_text", "product_id")


def user_rejection_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per known user: items past the user rule, how many were accepted, rejected, and the rate."""
    known = routed_items(spark, folder).where(
        F.col("outcome").isin(UNKNOWN_PRODUCT, AMOUNT_NOT_NUMERIC, BELOW_THRESHOLD, ACCEPTED)
    )
    counts = known.groupBy(F.col("user_key").alias("user_id")).agg(
        F.count(F.lit(1)).alias("items"), F.count(F.when(F.col("outcome") == ACCEPTED, 1)).alias("accepted")
    )
    return counts.select(
        "user_id",
        "items",
        "accepted",
        (F.col("items") - F.col("accepted")).alias("rejected"),
        ((F.col("items") - F.col("accepted")) / F.col("items")).alias("reject_rate"),
    )


def threshold_sensitivity(spark: SparkSession, folder: str, thresholds=CANDIDATE_THRESHOLDS) -> DataFrame:
    """One pass: a conditional count per candidate threshold, then one row per threshold."""
    valid = routed_items(spark, folder).where(F.col("outcome").isin(BELOW_THRESHOLD, ACCEPTED))
    aggs = [F.count(F.lit(1)).alias("n")] + [
        F.count(F.when(F.col("amount") < F.lit(t), 1)).alias(f"b{i}") for i, t in enumerate(thresholds)
    ]
    row = valid.agg(*aggs)
    per = F.array(
        *[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"b{i}").alias("below")) for i, t in enumerate(thresholds)]
    )
    return row.select("n", F.inline(per)).select(
        "threshold", F.col("below").cast("bigint").alias("below"), (F.col("n") - F.col("below")).alias("at_or_above")
    )


# ---------------------------------------------------------------- enrichment quality


def incomplete_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows whose lookup attribute came back NULL, per attribute (one pass)."""
    rows = accepted(spark, folder)
    names = ("user_name", "user_email", "product_name", "product_category")
    totals = rows.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.when(F.col(a).isNull(), 1)).alias(a) for a in names])
    per = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("null_rows")) for a in names])
    return totals.select("rows", F.inline(per)).select("attribute", F.col("null_rows").cast("bigint"), "rows")


# ---------------------------------------------------------------- amounts


def amount_percentiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank p50/p90/p99, minimum and maximum of accepted amounts per category."""
    rows = accepted(spark, folder)
    counts = value_counts(rows, "product_category", "transaction_amount")
    pct = nearest_rank(counts, "product_category", "transaction_amount", {"p50": 50, "p90": 90, "p99": 99})
    return pct.select(
        "product_category",
        F.col("transactions").cast("bigint").alias("transactions"),
        F.col("min_transaction_amount").alias("min_amount"),
        "p50",
        "p90",
        "p99",
        F.col("max_transaction_amount").alias("max_amount"),
    )


def amount_outliers_by_category(spark: SparkSession, folder: str, k: float = 5.0) -> DataFrame:
    """Rows with |amount - median| > k * MAD of their category (nearest-rank median and MAD).

    The narrow accepted rows are checkpointed: the statistics and the flagging
    both read them.  The per-category statistics are joined without a
    broadcast hint; adaptive execution broadcasts them once their real size
    is known to be small.
    """
    rows = materialize(
        accepted(spark, folder).select("msg_id", "item_index", "product_category", "transaction_amount")
    )
    counts = value_counts(rows, "product_category", "transaction_amount")
    medians = nearest_rank(counts, "product_category", "transaction_amount", {"median": 50}).select(
        "product_category", "median"
    )
    m = medians.withColumnRenamed("product_category", "_cat")
    deviations = (
        counts.join(m, counts["product_category"].eqNullSafe(F.col("_cat")))
        .groupBy("product_category", F.abs(F.col("transaction_amount") - F.col("median")).alias("_dev"))
        .agg(F.sum("_n").alias("_n"))
    )
    mads = nearest_rank(deviations, "product_category", "_dev", {"mad": 50}).select(
        F.col("product_category").alias("_cat2"), "mad"
    )
    stats = medians.join(mads, medians["product_category"].eqNullSafe(F.col("_cat2"))).select(
        F.col("product_category").alias("_cat"), "median", "mad"
    )
    flagged = rows.join(stats, rows["product_category"].eqNullSafe(F.col("_cat"))).where(
        (F.col("mad") > 0) & (F.abs(F.col("transaction_amount") - F.col("median")) > F.lit(k) * F.col("mad"))
    )
    return flagged.select("msg_id", "item_index", "product_category", "transaction_amount", "median", "mad")


def late_transactions(spark: SparkSession, folder: str, max_lag_seconds: int = 3600) -> DataFrame:
    """Accepted transactions published more than ``max_lag_seconds`` after they happened, with the lag."""
    rows = accepted(spark, folder).where(F.col("transaction_time").isNotNull())
    lag_us = F.unix_micros("publish_time") - F.unix_micros("transaction_time")
    return rows.where(lag_us > F.lit(max_lag_seconds * 1_000_000)).select(
        "msg_id", "item_index", "user_id", "transaction_time", "publish_time", (lag_us / F.lit(1e6)).alias("lag_seconds")
    )


# ---------------------------------------------------------------- revenue


def revenue_by_category_day(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted transactions and revenue per UTC transaction day and category (NULLs are groups)."""
    rows = accepted(spark, folder)
    return rows.groupBy(utc_date(F.col("transaction_time")).alias("day"), "product_category").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("transaction_amount").alias("revenue")
    )


def category_day_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by category and day, with category subtotals and a grand total, told apart by ``level``."""
    rows = accepted(spark, folder).withColumn("day", utc_date(F.col("transaction_time")))
    rolled = rows.rollup("product_category", "day").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("transaction_amount").alias("revenue"),
    )
    level = F.when(F.col("_g") == 0, "day").when(F.col("_g") == 1, "category").otherwise("total")
    return rolled.select(level.alias("level"), "product_category", "day", "transactions", "revenue")


def category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Categories are few (bounded by the product lookup), so one-partition windows over them are cheap."""
    per = accepted(spark, folder).groupBy("product_category").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("transaction_amount").alias("revenue")
    )
    everything = Window.partitionBy()
    return per.select(
        "product_category",
        "transactions",
        "revenue",
        (F.col("revenue") / F.sum("revenue").over(everything)).alias("share"),
        F.rank().over(Window.orderBy(_cents(F.col("revenue")).desc())).cast("int").alias("revenue_rank"),
    )


def daily_revenue_change(spark: SparkSession, folder: str) -> DataFrame:
    """Days are bounded by the time span, so the calendar and its lag window are small."""
    per_day = materialize(
        accepted(spark, folder)
        .where(F.col("transaction_time").isNotNull())
        .groupBy(utc_date(F.col("transaction_time")).alias("day"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("transaction_amount").alias("revenue"))
    )
    calendar = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    filled = calendar.join(per_day, "day", "left").select(
        "day",
        F.coalesce(F.col("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
    )
    return filled.withColumn("change", F.col("revenue") - F.lag("revenue").over(Window.orderBy("day")))


def top_products_by_revenue(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` products by accepted revenue (rounded to cents, ties by id), numbered from 1."""
    per = accepted(spark, folder).groupBy("product_id").agg(
        F.first("product_name").alias("product_name"),
        F.first("product_category").alias("product_category"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("transaction_amount").alias("revenue"),
    )
    order = [_cents(F.col("revenue")).desc(), F.col("product_id").asc()]
    best = per.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id",
        "product_name",
        "product_category",
        "transactions",
        "revenue",
    )


# ---------------------------------------------------------------- users


def user_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user count, spend, average, extremes, first and last purchase and distinct products."""
    return accepted(spark, folder).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("transaction_amount").alias("total_amount"),
        F.avg("transaction_amount").alias("avg_amount"),
        F.min("transaction_amount").alias("min_amount"),
        F.max("transaction_amount").alias("max_amount"),
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
        F.count_distinct("product_id").alias("distinct_products"),
    )


def user_purchase_rank(spark: SparkSession, folder: str) -> DataFrame:
    """A user's products are bounded by the product lookup, so the per-user window stays small."""
    per = accepted(spark, folder).groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("transaction_amount").alias("spend")
    )
    w = Window.partitionBy("user_id").orderBy(_cents(F.col("spend")).desc())
    return per.withColumn("spend_rank", F.rank().over(w).cast("int"))


def running_user_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted, timed transaction with the user's cumulative spend up to and including its time."""
    rows = accepted(spark, folder).where(F.col("transaction_time").isNotNull())
    rows = rows.select("user_id", "product_id", "transaction_time", "transaction_amount")
    return running_total(rows, "user_id", "transaction_time", "transaction_amount").select(
        "user_id", "product_id", "transaction_time", "transaction_amount", "running_total"
    )


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's accepted transactions grouped into sessions split by gaps of more than 30 minutes."""
    rows = accepted(spark, folder).where(F.col("transaction_time").isNotNull())
    return gap_sessions(rows, "user_id", "transaction_time", "transaction_amount", SESSION_GAP_SECONDS)


def new_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Users per UTC day whose first accepted transaction falls on that day."""
    firsts = (
        accepted(spark, folder)
        .where(F.col("transaction_time").isNotNull())
        .groupBy("user_id")
        .agg(F.min("transaction_time").alias("first"))
    )
    return firsts.groupBy(utc_date(F.col("first")).alias("day")).agg(F.count(F.lit(1)).alias("new_users"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the five others with the greatest share of common buyers, for cross-selling."""
    return bought_together(accepted(spark, folder))
