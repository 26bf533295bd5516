"""Loads that account for every input: fetched answers, CSV exports and API fetches."""

import base64
import os
from txflow.plans.reconcile import publish_answers
from txflow.sources.topic import read_topic_dir


def test_topic_and_log_come_from_the_same_answers(spark, workdir):
    # Made-up answers: JSON, bytes that are not UTF-8, the same again, nothing; and URLs that don't answer.
    bodies = [b'[{"a": 1}]', b"\xff\x00not text", b"\xff\x00not text", b""]
    urls = [f"data:application/json;base64,{base64.b64encode(b).decode()}" for b in bodies] + ["data:", "", None]
    requests = spark.createDataFrame(list(enumerate(urls)), "fetch_id bigint, url string")
    topic, log = os.path.join(workdir, "topic"), os.path.join(workdir, "log")
    found = publish_answers(requests, topic, log)
    want = [(i, i < 4, bodies[i] if i < 4 else None) for i in range(7)]
    assert sorted((r.fetch_id, r.answered, r.value and bytes(r.value) if r.value else (b"" if r.answered else None)) for r in found.collect()) == want
    messages = read_topic_dir(spark, topic).collect()
    assert sorted(bytes(m.value) for m in messages) == sorted(bodies) and len({m.msg_id for m in messages}) == 4
    assert sorted((r.fetch_id, r.answered) for r in spark.read.parquet(log).collect()) == [row[:2] for row in want]
