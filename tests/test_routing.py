"""Routing rules on hand-made messages and against a plain-Python restatement."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from txflow.operators.decode import decode_items
from txflow.operators.lookups import PRODUCTS, USERS, collapse
from txflow.operators.routing import error_rows, output_rows, python_float_text, route, transaction_rows

# Made-up lookup rows for the test.
USERS_ROWS = [
    ("u1", "Ada", "ada@example.com"),
    ("u2", None, None),
    ("1", "One", None),
    ("u3", "Bo", "z@example.com"),
    ("u3", "Cy", None),
]
PRODUCT_ROWS = [("p1", "Pen", "Office")]

# Made-up messages covering each rule and each kind of dirt.
CASES = [
    ("M1", b'{"user_id":"u1","product_id":"p1","transaction_amount":25.5,"transaction_time":"2024-01-01T00:00:07.179575"}', "accepted", None),
    ("M2", b'{"user_id":"u1","product_id":"p1","transaction_amount":10}', "accepted", None),
    ("M3", b'{"user_id":"u1","product_id":"p1","transaction_amount":9.99}', "below_threshold", "Transaction amount 9.99 below threshold"),
    ("M4", b'{"user_id":"u1","product_id":"p1","transaction_amount":-5}', "below_threshold", "Transaction amount -5 below threshold"),
    ("M5", b'{"user_id":"u2","product_id":"p1","transaction_amount":5.0,"user_name":"Old","note":"x"}', "below_threshold", "Transaction amount 5.0 below threshold"),
    ("M6", b'{"user_id":"u9","product_id":"p9","transaction_amount":1}', "unknown_user", "User ID u9 not found in user lookup"),
    ("M7", b'{"user_id":"u1","product_id":"p9"}', "unknown_product", "Product ID p9 not found in product lookup"),
    ("M8", b"{}", "unknown_user", "User ID None not found in user lookup"),
    ("M9", b'{"user_id":1,"product_id":"p1","transaction_amount":20}', "unknown_user", "User ID 1 not found in user lookup"),
    ("M10", b'{"user_id":"U1","product_id":"p1","transaction_amount":20}', "unknown_user", "User ID U1 not found in user lookup"),
    ("M11", b'{"user_id":"u2","product_id":"p1","transaction_amount":20}', "accepted", None),
    ("M12", b'{"user_id":"u3","product_id":"p1","transaction_amount":20}', "accepted", None),
    ("M13", b'{"user_id":"u1","product_id":"p1","transaction_amount":"12.5"}', "accepted", None),
    ("M14", b'{"user_id":"u1","product_id":"p1","transaction_amount":"12d"}', "amount_not_numeric", "Transaction amount missing or not numeric"),
    ("M15", b'{"user_id":"u1","product_id":"p1"}', "amount_not_numeric", "Transaction amount missing or not numeric"),
    ("M16", b"{bad", "malformed", "Malformed message"),
    ("M17", b"42", "malformed", "Malformed message"),
    ("M18", b"\xff", "malformed", "Malformed message"),
    ("M19", b'{"user_id":"u1","product_id":"p1","transaction_amount":9.50}', "below_threshold", "Transaction amount 9.5 below threshold"),
    ("M20", b'{"user_id":"u1","product_id":"p1","transaction_amount":true}', "amount_not_numeric", "Transaction amount missing or not numeric"),
    ("M21", b'{"user_id":" u1","product_id":"p1","transaction_amount":20}', "unknown_user", "User ID  u1 not found in user lookup"),
    ("M22", b'{"user_id":"u1","product_id":"p1","transaction_amount":"9.50"}', "below_threshold", "Transaction amount 9.50 below threshold"),
    ("M23", b'{"a":1,"a":2}', "malformed", "Malformed message"),
    ("M24", b"", "malformed", "Malformed message"),
    ("M25", b"null", "malformed", "Malformed message"),
    ("M26", b'{"user_id":"u1","product_id":"p1","transaction_amount":-12345678.50}', "below_threshold", "Transaction amount -12345678.5 below threshold"),
    ("M27", b'{"user_id":"u1","product_id":"p1","transaction_amount":0.10}', "below_threshold", "Transaction amount 0.1 below threshold"),
    ("M28", b'{"user_id":"u1","product_id":"p1","transaction_amount":-10.0}', "below_threshold", "Transaction amount -10.0 below threshold"),
    ("M29", b'{"user_id":12.0,"product_id":"p1"}', "unknown_user", "User ID 12.0 not found in user lookup"),
    ("M30", b'{"user_id":"u1","product_id":1e3}', "unknown_product", "Product ID 1e3 not found in product lookup"),
    ("M31", b'{"user_id":"u1","product_id":"p1","transaction_amount":-12345678.901234567}', "below_threshold", "Transaction amount -12345678.901234567 below threshold"),
    ("M32", b'{"user_id":"u1","product_id":"p1","transaction_amount":-1.5e9}', "below_threshold", "Transaction amount -1500000000.0 below threshold"),
    ("M33", b'{"user_id":"u1","product_id":"p1","transaction_amount":0.0}', "below_threshold", "Transaction amount 0.0 below threshold"),
]


def _run(spark, cases, user_rows=USERS_ROWS):
    msgs = spark.createDataFrame(
        [(i, pd.Timestamp("2026-01-05", tz="UTC").to_pydatetime(), bytearray(v)) for i, (_, v, _, _) in enumerate(cases)],
        "msg_id bigint, publish_time timestamp, value binary",
    )
    users = collapse(spark.createDataFrame(user_rows, "user_id string, user_name string, user_email string"), USERS)
    products = collapse(
        spark.createDataFrame(PRODUCT_ROWS, "product_id string, product_name string, product_category string"), PRODUCTS
    )
    return route(decode_items(msgs), users, products)


def test_message_cases(spark):
    routed = _run(spark, CASES).cache()
    got = {r.msg_id: r.outcome for r in routed.select("msg_id", "outcome").collect()}
    assert got == {i: c[2] for i, c in enumerate(CASES)}
    errors = error_rows(routed.where("outcome != 'accepted'"), F.lit("2026-01-01 00:00:00")).collect()
    assert sorted(r.error_message for r in errors) == sorted(c[3] for c in CASES if c[3])
    for r in errors:
        assert r.original_record is not None and r.error_time is not None


def test_amount_failure_record_is_enriched(spark):
    routed = _run(spark, [CASES[4]])
    (row,) = error_rows(routed).collect()
    record = json.loads(row.original_record)
    assert record["user_name"] is None and record["user_email"] is None
    assert record["product_name"] == "Pen" and record["product_category"] == "Office"
    assert record["note"] == "x" and record["transaction_amount"] == 5.0


def test_lookup_miss_record_is_as_received(spark):
    routed = _run(spark, [CASES[5]])
    (row,) = error_rows(routed).collect()
    assert json.loads(row.original_record) == json.loads(CASES[5][1])


def test_accepted_rows_keep_microseconds_and_winner(spark):
    routed = _run(spark, [CASES[0], CASES[11], CASES[1]])
    collected = transaction_rows(routed).collect()
    rows = {r.user_id: r for r in collected}
    m1 = [r for r in collected if r.transaction_amount == 25.5][0]
    assert m1.transaction_time.microsecond == 179575
    assert rows["u3"].user_name == "Cy" and rows["u3"].user_email is None


def test_null_key_user_row_matches_absent_id(spark):
    routed = _run(spark, [CASES[7]], USERS_ROWS + [(None, "Nobody", None)])
    (row,) = error_rows(routed).collect()
    assert row.error_message == "Product ID None not found in product lookup"


def test_undecodable_bytes_keep_their_base64(spark):
    import base64

    # Made-up payload: a long run of bytes that are not UTF-8.
    payload = b"\xff\xfe" * 150
    routed = _run(spark, [("B", payload, None, None)])
    (row,) = routed.select("malformed", "item_text").collect()
    assert row.malformed and row.item_text == base64.b64encode(payload).decode("ascii")


def test_array_payload_items(spark):
    cases = [("A", b'[{"user_id":"u1","product_id":"p1","transaction_amount":20},3,"x",{"user_id":"zz"}]', None, None),
             ("B", b"[]", None, None)]
    routed = _run(spark, cases)
    got = sorted((r.msg_id, r.item_index, r.outcome) for r in routed.collect())
    assert got == [(0, 0, "accepted"), (0, 1, "malformed"), (0, 2, "malformed"), (0, 3, "unknown_user")]


def _brute_outcomes(folder):
    topic = pd.read_parquet(os.path.join(folder, "topic_messages.parquet"))
    users = pd.read_parquet(os.path.join(folder, "user_lookup.parquet"))
    products = pd.read_parquet(os.path.join(folder, "product_lookup.parquet"))
    u = brute.collapse(users.astype(object).where(users.notna(), None).itertuples(index=False, name=None))
    p = brute.collapse(products.astype(object).where(products.notna(), None).itertuples(index=False, name=None))
    return list(brute.route_all(zip(topic.msg_id, topic.value), u, p))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_plain_python(spark, data_root, which):
    from txflow.plans.enrichment import error_log_entries, route_outcomes

    folder = os.path.join(data_root, which)
    expected = _brute_outcomes(folder)
    got = route_outcomes(spark, folder).select("msg_id", "item_index", "outcome").collect()
    assert sorted((r.msg_id, r.item_index, r.outcome) for r in got) == sorted(
        (e["msg_id"], e["item_index"], e["outcome"]) for e in expected
    )
    want_messages = []
    for e in expected:
        o = e["outcome"]
        if o == "malformed":
            want_messages.append("Malformed message")
        elif o == "unknown_user":
            want_messages.append(f"User ID {brute.id_text(e['record'], 'user_id')} not found in user lookup")
        elif o == "unknown_product":
            want_messages.append(f"Product ID {brute.id_text(e['record'], 'product_id')} not found in product lookup")
        elif o == "amount_not_numeric":
            want_messages.append("Transaction amount missing or not numeric")
        elif o == "below_threshold":
            want_messages.append(f"Transaction amount {e['amount_text']} below threshold")
    msgs = [r.error_message for r in error_log_entries(spark, folder).select("error_message").collect()]
    assert sorted(msgs) == sorted(want_messages)


def test_floats_print_as_python_prints_them(spark):
    values = [0.0, 5.0, 0.5, 9.99, -10.0, 0.0001, 0.00001, 1.5e-7, 123456.789, 1e7, 1.25e15, 1e16, -3.25e20, 100.25, 0.012]
    found = spark.createDataFrame([(v,) for v in values], "v double").select("v", python_float_text(F.col("v").cast("string")).alias("t"))
    assert [r.t for r in found.collect()] == [repr(v) for v in values]


def test_a_printed_float_is_taken_apart_once(spark):
    printed = spark.range(1).select(python_float_text(F.col("id").cast("string")).alias("t"))
    assert printed._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract(") == 4


def test_generated_methods_are_small_enough_to_be_compiled(spark):
    messages = spark.createDataFrame([(1, CASES[0][1])], "msg_id long, value binary").withColumn("publish_time", F.current_timestamp())
    users = F.broadcast(collapse(spark.createDataFrame(USERS_ROWS, "user_id string, user_name string, user_email string"), USERS))
    products = F.broadcast(collapse(spark.createDataFrame(PRODUCT_ROWS, "product_id string, product_name string, product_category string"), PRODUCTS))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # generated code is only known beforehand without it
    try:
        plan = output_rows(route(decode_items(messages), users, products))._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(plan)
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and max(sizes) < 8000


def test_amounts_written_as_python_prints_them(spark):
    texts = ["9.5", "-9.5", "0.5", "-0.0001", "0.00001", "0.00012", "5.0", "0.0", "-0.0", "9.50", "0.10", "7", "123456789012345.0", "1.0E-5", "1.5E7", "2.00"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", python_float_text(F.col("t")).alias("printed")).collect()
    assert {r.t: r.printed for r in found if r.t != "-0.0"} == {t: repr(float(t)) for t in texts if t != "-0.0"}
