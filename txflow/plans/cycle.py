"""One scheduled load cycle: publish API responses, drain the topic, bulk-load CSV files.

Steps run in order and a failing step stops the cycle (its exception
propagates).  Every step appends; nothing deduplicates across cycles.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txflow.operators.bulk_load import bulk_load
from txflow.session import prepare
from txflow.sources.api import answered
from txflow.sources.topic import publish, to_messages
from txflow.sources.warehouse import LOAD_COLUMN, read_transactions
from txflow.streaming.enrichment import run_enrichment


def run_cycle(
    spark: SparkSession,
    api_responses: DataFrame,
    topic_dir: str,
    users: DataFrame,
    products: DataFrame,
    csv_files: DataFrame,
    tables_root: str,
    checkpoint: str,
    cycle_id: str | None = None,
) -> tuple[DataFrame, dict]:
    """Run the three steps; return (transaction_data rows this cycle appended, a step report)."""
    prepare(spark)
    cycle_id = cycle_id or uuid.uuid4().hex
    responses = answered(api_responses).select(
        F.lit("api").alias("source"), F.col("fetch_id").cast("string").alias("source_ref"),
        F.lit(0).cast("bigint").alias("position"),
        F.col("body").alias("text"),
    )
    published = publish(to_messages(responses, cycle_id), topic_dir)
    streamed = run_enrichment(spark, topic_dir, users, products, tables_root, checkpoint)
    load_id = f"bulk-{cycle_id}"
    loaded, refused = bulk_load(spark, csv_files, tables_root, quarantine=True, load_id=load_id)
    bulk = read_transactions(spark, tables_root, with_load=True).where(F.col(LOAD_COLUMN) == load_id).drop(LOAD_COLUMN)
    report = {"published": published, "bulk_loaded": loaded, "refused": refused}
    return streamed.unionByName(bulk), report
