"""Re-routing lookup failures from error_logs with the same and with refreshed lookups."""

import os

from pyspark.sql import functions as F

from txflow.plans.enrichment import error_log_entries
from txflow.plans.records import lookup_failures, reprocess_into_tables, reprocess_rejected_records
from txflow.sources.warehouse import read_errors, read_transactions


def test_same_lookups_give_the_same_messages(spark, small):
    rows = reprocess_rejected_records(spark, small)
    assert rows.count() == lookup_failures(error_log_entries(spark, small)).count()
    assert rows.where(~F.col("new_message").eqNullSafe(F.col("old_message"))).count() == 0


def test_refreshed_lookups_accept_and_append(spark, small, workdir):
    users = spark.read.parquet(os.path.join(small, "user_lookup.parquet"))
    products = spark.read.parquet(os.path.join(small, "product_lookup.parquet"))
    errors = error_log_entries(spark, small)
    failures = lookup_failures(errors)
    # Made-up refresh: every product id the products lookup missed now exists.
    missing = (
        failures.where(F.col("error_message").startswith("Product ID "))
        .select(F.regexp_extract("error_message", r"^Product ID (.*) not found in product lookup$", 1).alias("product_id"))
        .where(F.col("product_id") != "None")
        .distinct()
        .select("product_id", F.lit("Added").alias("product_name"), F.lit("New").alias("product_category"))
    )
    refreshed = products.unionByName(missing)
    counts = reprocess_into_tables(spark, errors, users, refreshed, workdir)
    assert sum(counts.values()) == failures.count()
    accepted = counts.get("accepted", 0)
    assert accepted > 0
    assert read_transactions(spark, workdir).count() == accepted
    assert read_errors(spark, workdir).count() == failures.count() - accepted
    assert read_errors(spark, workdir).where(F.col("error_message").startswith("Product ID P")).count() == 0
