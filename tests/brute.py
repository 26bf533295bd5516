"""Plain-Python restatement of the routing rules, used to check the Spark jobs.

It works on a handful of rows in memory; it is a test aid, not a code path
of the library.
"""

from __future__ import annotations

import base64
import json
import re

NUMERIC = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


class Duplicate(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(f"not JSON: {name}")


def _loads(text):
    dec = json.JSONDecoder(object_pairs_hook=_no_duplicates, parse_constant=_no_constants)
    value, end = dec.raw_decode(text.lstrip(" \t\r\n"))
    return value


def decode(value: bytes):
    """List of (item_index, malformed, item_text, record-or-None)."""
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return [(0, True, base64.b64encode(value).decode("ascii"), None)]
    try:
        parsed = _loads(text)
    except (ValueError, RecursionError):
        return [(0, True, text, None)]
    if isinstance(parsed, dict):
        return [(0, False, text, parsed)]
    if isinstance(parsed, list):
        out = []
        for i, e in enumerate(parsed):
            out.append((i, not isinstance(e, dict), json.dumps(e), e if isinstance(e, dict) else None))
        return out
    return [(0, True, text, None)]


def collapse(rows):
    """{key: (a1, a2)} keeping the greatest pair, NULL below every string."""
    best = {}

    def rank(pair):
        return tuple((0, "") if v is None else (1, v) for v in pair)

    for key, a1, a2 in rows:
        cur = best.get(key)
        if cur is None or rank((a1, a2)) > rank(cur):
            best[key] = (a1, a2)
    return best


_MISSING = object()


def _match(record, field, lookup):
    v = record.get(field, _MISSING)
    if v is _MISSING or v is None:
        return None in lookup, None
    if isinstance(v, str):
        return v in lookup, v
    return False, v


def id_text(record, field):
    v = record.get(field)
    if v is None:
        return "None"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def amount(record):
    v = record.get("transaction_amount")
    if isinstance(v, bool) or v is None:
        return None, None
    if isinstance(v, (int, float)):
        return float(v), repr(v)
    if isinstance(v, str) and NUMERIC.match(v):
        return float(v), v
    return None, None


def route(record, users, products, threshold=10.0):
    """(outcome, user_key, product_key, amount, amount_text)."""
    hit, ukey = _match(record, "user_id", users)
    if not hit:
        return "unknown_user", None, None, None, None
    hit, pkey = _match(record, "product_id", products)
    if not hit:
        return "unknown_product", ukey, None, None, None
    value, text = amount(record)
    if value is None:
        return "amount_not_numeric", ukey, pkey, None, None
    if value < threshold:
        return "below_threshold", ukey, pkey, value, text
    return "accepted", ukey, pkey, value, text


def route_all(messages, users, products):
    """messages: iterable of (msg_id, value bytes); yields dicts per item."""
    for msg_id, value in messages:
        for index, malformed, text, record in decode(bytes(value)):
            if malformed:
                yield {"msg_id": msg_id, "item_index": index, "outcome": "malformed", "item_text": text}
                continue
            outcome, ukey, pkey, value_, atext = route(record, users, products)
            yield {
                "msg_id": msg_id,
                "item_index": index,
                "outcome": outcome,
                "item_text": text,
                "record": record,
                "user_key": ukey,
                "product_key": pkey,
                "amount": value_,
                "amount_text": atext,
            }


LOCAL_DT = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?$")


def parse_time(value):
    """ISO local date-time text read as UTC; anything else gives None."""
    import datetime as dt

    if not isinstance(value, str) or not LOCAL_DT.match(value):
        return None
    text = value.replace(" ", "T")
    if len(text) == 16:
        text += ":00"
    try:
        parsed = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    return parsed.replace(tzinfo=dt.timezone.utc)


def load_folder(folder):
    """Items of the topic in a folder, routed in plain Python, as a pandas DataFrame.

    Columns: msg_id, item_index, publish_time, outcome, item_text, user_text,
    product_text, user_id, product_id, user_name, user_email, product_name,
    product_category, transaction_amount, transaction_time, amount_text.
    """
    import os

    import pandas as pd

    topic = pd.read_parquet(os.path.join(folder, "topic_messages.parquet"))
    if topic.publish_time.dt.tz is None:
        topic["publish_time"] = topic.publish_time.dt.tz_localize("UTC")
    users = pd.read_parquet(os.path.join(folder, "user_lookup.parquet"))
    products = pd.read_parquet(os.path.join(folder, "product_lookup.parquet"))
    u = collapse(users.astype(object).where(users.notna(), None).itertuples(index=False, name=None))
    p = collapse(products.astype(object).where(products.notna(), None).itertuples(index=False, name=None))
    times = dict(zip(zip(topic.msg_id, topic.index), topic.publish_time))
    rows = []
    for (msg_id, pos), value in zip(zip(topic.msg_id, topic.index), topic.value):
        for item in route_all([(msg_id, value)], u, p):
            rec = item.get("record") or {}
            ua = u.get(item.get("user_key"), (None, None)) if item["outcome"] not in ("malformed", "unknown_user") else (None, None)
            pa = (
                p.get(item.get("product_key"), (None, None))
                if item["outcome"] not in ("malformed", "unknown_user", "unknown_product")
                else (None, None)
            )
            rows.append(
                {
                    "msg_id": msg_id,
                    "item_index": item["item_index"],
                    "publish_time": times[(msg_id, pos)],
                    "outcome": item["outcome"],
                    "item_text": item["item_text"],
                    "user_text": None if item["outcome"] == "malformed" else _text_or_none(rec, "user_id"),
                    "product_text": None if item["outcome"] == "malformed" else _text_or_none(rec, "product_id"),
                    "user_id": item.get("user_key"),
                    "product_id": item.get("product_key"),
                    "user_name": ua[0],
                    "user_email": ua[1],
                    "product_name": pa[0],
                    "product_category": pa[1],
                    "transaction_amount": item.get("amount"),
                    "transaction_time": parse_time(rec.get("transaction_time")),
                    "amount_text": item.get("amount_text"),
                }
            )
    return pd.DataFrame(rows)


def _text_or_none(record, field):
    v = record.get(field)
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)
