"""API bodies, ingestion onto the topic, publish counts and parallel URL fetches."""

import csv
import io
import json
import os

import pandas as pd
import pytest

from helpers import rows_of, same_rows


def _parse(text):
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _answered(folder):
    api = pd.read_parquet(os.path.join(folder, "api_responses.parquet"))
    return api, api[(api.status == 200) & api.body.notna()]


def _expected_messages(folder):
    drops = pd.read_parquet(os.path.join(folder, "csv_files.parquet"))
    _, ok = _answered(folder)
    out = []
    for path, body in zip(drops.path, drops.body):
        if not path.startswith("exports/"):
            continue
        recs = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
        for rec in recs[1:]:
            out.append(("csv", path, {h: (rec[i] if i < len(rec) and rec[i] != "" else None) for i, h in enumerate(recs[0])}))
    for fid, body in zip(ok.fetch_id, ok.body):
        valid, value = _parse(body)
        if valid and isinstance(value, list):
            out += [("api", str(fid), e) for e in value]
        elif valid:
            out.append(("api", str(fid), value))
        else:
            out.append(("api", str(fid), body))
    return out


def _canon(value):
    return json.dumps(value, sort_keys=True, ensure_ascii=False)


def _decoded(source, value):
    text = bytes(value).decode("utf-8")
    valid, parsed = _parse(text)
    return parsed if valid else text


def test_encode_round_trip(spark, data_root):
    from pyspark.sql import functions as F

    from txflow.plans.enrichment import enrich_topic_batch
    from txflow.plans.records import decode_transactions, encode

    folder = os.path.join(data_root, "odd")
    rows = enrich_topic_batch(spark, folder)
    encoded = encode(rows)
    back = decode_transactions(encoded)
    same_rows(rows_of(back), rows_of(rows))
    sample = json.loads(bytes(encoded.where(F.col("value").isNotNull()).first().value).decode("utf-8"))
    assert set(sample) == {"user_id", "user_name", "user_email", "product_id", "product_name", "product_category", "transaction_amount", "transaction_time"}
