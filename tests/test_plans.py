"""Physical plans: the enrichment joins broadcast bounded lookups, stay in the JVM and prune columns."""

import os

from pyspark.sql import functions as F

from txflow.operators.decode import decode_items
from txflow.operators.routing import record_fields
from txflow.plans import analytics, enrichment


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_lookups_without_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(enrichment.enrich_topic_batch(spark, folder))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_large_lookup_is_not_broadcast(spark, data_root):
    from txflow.operators.lookups import PRODUCTS, USERS, collapse, join_side
    from txflow.operators.decode import decode_items
    from txflow.operators.routing import route
    from txflow.sources.tables import read_product_lookup, read_topic, read_user_lookup

    folder = os.path.join(data_root, "sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        users = join_side(collapse(read_user_lookup(spark, folder), USERS), max_broadcast_rows=10)
        products = join_side(collapse(read_product_lookup(spark, folder), PRODUCTS), max_broadcast_rows=10)
        routed = route(decode_items(read_topic(spark, folder)), users, products)
        plan = _plan(routed)
        assert "BroadcastHashJoin" not in plan
        assert routed.count() == enrichment.routed_items(spark, folder).count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_items_are_not_sorted_for_large_lookups(spark):
    from txflow.operators.lookups import PRODUCTS, USERS, collapse, join_side
    from txflow.operators.routing import route

    users = spark.createDataFrame([("u", "n", "e")], "user_id string, user_name string, user_email string")
    products = spark.createDataFrame([("p", "n", "c")], "product_id string, product_name string, product_category string")
    message = F.encode(F.lit('{"user_id": "u", "product_id": "p", "transaction_amount": 12}'), "UTF-8").alias("value")
    messages = spark.range(3).select(F.col("id").alias("msg_id"), F.current_timestamp().alias("publish_time"), message)
    sides = join_side(collapse(users, USERS), max_broadcast_rows=0), join_side(collapse(products, PRODUCTS), max_broadcast_rows=0)
    routed = route(decode_items(messages), *sides)
    plan = _plan(routed)
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan
    assert [row.outcome for row in routed.collect()] == ["accepted"] * 3


def test_topic_scan_reads_only_needed_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = enrichment.routed_items(spark, folder).select("outcome")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:binary>" in plan or "ReadSchema: struct<msg_id:bigint,value:binary>" in plan


def test_reports_keep_codegen(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(analytics.revenue_by_category_day(spark, folder))
    assert "HashAggregate" in plan and "BroadcastHashJoin" in plan


def test_filters_on_fields_do_not_read_records_again(spark):
    messages = spark.range(3).select(F.col("id").alias("msg_id"), F.current_timestamp().alias("publish_time"), F.encode(F.lit("{}"), "UTF-8").alias("value"))
    timed = record_fields(decode_items(messages)).where(F.col("transaction_time").isNotNull() & F.col("user_key").isNotNull())
    filters = [line for line in timed._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter " in line]
    assert filters and not any("variant_get" in line for line in filters)
