"""Every report over routed items, checked against plain pandas over the plain-Python routing."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

import brute
from helpers import rows_of, same_rows
from txflow.plans import analytics, enrichment, quality

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    items = brute.load_folder(folder)
    return folder, items


def _acc(items):
    return items[items.outcome == "accepted"].copy()


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v


def _day(ts):
    return None if ts is None or pd.isna(ts) else ts.date()


def test_outcome_counts(spark, case):
    folder, items = case
    want = items.outcome.value_counts().to_dict()
    got = {r.outcome: r.items for r in enrichment.outcome_counts(spark, folder).collect()}
    assert set(got) == {"accepted", "malformed", "unknown_user", "unknown_product", "amount_not_numeric", "below_threshold"}
    assert got == {k: want.get(k, 0) for k in got}


def test_enrich_topic_batch(spark, case):
    folder, items = case
    a = _acc(items)
    cols = ["user_id", "user_name", "user_email", "product_id", "product_name", "product_category", "transaction_amount", "transaction_time"]
    want = [tuple(_none(v) for v in r) for r in a[cols].itertuples(index=False, name=None)]
    same_rows(rows_of(enrichment.enrich_topic_batch(spark, folder), cols), want)


def test_enrich_items_hits(spark, case):
    folder, items = case
    wf = items[items.outcome != "malformed"]
    got = enrichment.enrich_items(spark, folder)
    assert got.count() == len(wf)
    hits = {(r.msg_id, r.item_index): (r.user_hit, r.product_hit) for r in got.select("msg_id", "item_index", "user_hit", "product_hit").collect()}
    for r in wf.itertuples():
        user_hit, product_hit = hits[(r.msg_id, r.item_index)]
        assert user_hit == (r.outcome != "unknown_user")
        if r.outcome not in ("unknown_user", "unknown_product"):
            assert product_hit


def test_unknown_ids(spark, case):
    folder, items = case
    for outcome, fn in (("unknown_user", enrichment.unknown_users), ("unknown_product", enrichment.unknown_products)):
        sub = items[items.outcome == outcome]
        want = [
            (r.msg_id, r.item_index, r.user_text if r.user_text is not None else "None", r.product_text if r.product_text is not None else "None")
            for r in sub.itertuples()
        ]
        same_rows(rows_of(fn(spark, folder), ["msg_id", "item_index", "user_id", "product_id"]), want)


def test_error_counts_by_reason_day(spark, case):
    folder, items = case
    rej = items[items.outcome != "accepted"]
    want = rej.groupby([rej.publish_time.dt.date, rej.outcome]).size()
    same_rows(rows_of(analytics.error_counts_by_reason_day(spark, folder), ["day", "outcome", "items"]), [(d, o, n) for (d, o), n in want.items()])


def test_hourly_outcome_counts(spark, case):
    folder, items = case
    hour = items.publish_time.dt.floor("h")
    g = items.groupby(hour).agg(items=("outcome", "size"), accepted=("outcome", lambda s: int((s == "accepted").sum())))
    want = [(h, n, a, n - a, (n - a) / n) for h, (n, a) in g.iterrows()]
    same_rows(rows_of(analytics.hourly_outcome_counts(spark, folder)), want)


@pytest.mark.parametrize("outcome,col,fn", [
    ("unknown_user", "user_text", analytics.unknown_user_ids_ranked),
    ("unknown_product", "product_text", analytics.unknown_product_ids_ranked),
])
def test_ranked_unknown(spark, case, outcome, col, fn):
    folder, items = case
    sub = items[items.outcome == outcome].copy()
    sub["k"] = sub[col].where(sub[col].notna(), "None")
    g = sub.groupby("k").agg(items=("msg_id", "size"), distinct=("msg_id", "nunique"), first=("publish_time", "min"), last=("publish_time", "max"))
    ordered = sorted(g.itertuples(), key=lambda r: (-r.items, r.Index.encode("utf-8")))
    want = [(i + 1, r.Index, r.items, r.distinct, r.first, r.last) for i, r in enumerate(ordered)]
    same_rows(rows_of(fn(spark, folder)), want)


def test_user_rejection_rates(spark, case):
    folder, items = case
    sub = items[items.outcome.isin(["unknown_product", "amount_not_numeric", "below_threshold", "accepted"])]
    want = []
    for key, grp in sub.groupby(sub.user_id.fillna("\0null"), dropna=False):
        n, a = len(grp), int((grp.outcome == "accepted").sum())
        want.append((None if key == "\0null" else key, n, a, n - a, (n - a) / n))
    same_rows(rows_of(analytics.user_rejection_rates(spark, folder)), want)


def test_threshold_sensitivity(spark, case):
    folder, items = case
    sub = items[items.outcome.isin(["below_threshold", "accepted"])]
    want = [(t, int((sub.transaction_amount < t).sum()), int((sub.transaction_amount >= t).sum())) for t in (0.0, 5.0, 10.0, 20.0, 50.0, 100.0)]
    same_rows(rows_of(analytics.threshold_sensitivity(spark, folder)), want)


def test_incomplete_enrichment(spark, case):
    folder, items = case
    a = _acc(items)
    want = [(c, int(a[c].isna().sum()), len(a)) for c in ("user_name", "user_email", "product_name", "product_category")]
    same_rows(rows_of(analytics.incomplete_enrichment(spark, folder)), want)


def _nearest(values, p):
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    for i, x in enumerate(v):
        if (i + 1) * 100 >= p * n and (i + 1 == n or v[i + 1] != x):
            return float(x)
    return float(v[-1])


def _groups(frame, col):
    return frame.groupby(frame[col].fillna("\0null"), dropna=False)


def _key(k):
    return None if k == "\0null" else k


def test_amount_percentiles(spark, case):
    folder, items = case
    a = _acc(items)
    want = [
        (_key(k), len(g), g.transaction_amount.min(), _nearest(g.transaction_amount, 50), _nearest(g.transaction_amount, 90), _nearest(g.transaction_amount, 99), g.transaction_amount.max())
        for k, g in _groups(a, "product_category")
    ]
    same_rows(rows_of(analytics.amount_percentiles_by_category(spark, folder)), want)


def test_amount_outliers(spark, case):
    folder, items = case
    a = _acc(items)
    want = []
    for k, g in _groups(a, "product_category"):
        med = _nearest(g.transaction_amount, 50)
        mad = _nearest((g.transaction_amount - med).abs(), 50)
        if mad > 0:
            for r in g[(g.transaction_amount - med).abs() > 5 * mad].itertuples():
                want.append((r.msg_id, r.item_index, _key(k), r.transaction_amount, med, mad))
    same_rows(rows_of(analytics.amount_outliers_by_category(spark, folder)), want)


def test_late_transactions(spark, case):
    folder, items = case
    a = _acc(items)
    a = a[a.transaction_time.notna()]
    want = []
    for r in a.itertuples():
        lag = (r.publish_time.to_pydatetime() - r.transaction_time).total_seconds()
        if lag > 3600:
            want.append((r.msg_id, r.item_index, r.user_id, r.transaction_time, r.publish_time, lag))
    same_rows(rows_of(analytics.late_transactions(spark, folder)), want)


def _with_day(a):
    a = a.copy()
    a["day"] = [_day(t) for t in a.transaction_time]
    return a


def test_revenue_by_category_day_and_rollup(spark, case):
    folder, items = case
    a = _with_day(_acc(items))
    a["d"] = a.day.astype(object).where(a.day.notna(), "\0null")
    a["c"] = a.product_category.fillna("\0null")
    detail = [(_key(d), _key(c), len(g), g.transaction_amount.sum()) for (d, c), g in a.groupby(["d", "c"])]
    same_rows(rows_of(analytics.revenue_by_category_day(spark, folder)), detail)
    want = [("day", c, d, n, s) for d, c, n, s in detail]
    want += [("category", _key(c), None, len(g), g.transaction_amount.sum()) for c, g in a.groupby("c")]
    want += [("total", None, None, len(a), a.transaction_amount.sum())]
    same_rows(rows_of(analytics.category_day_rollup(spark, folder), ["level", "product_category", "day", "transactions", "revenue"]), want)


def test_category_revenue_share(spark, case):
    folder, items = case
    a = _acc(items)
    total = a.transaction_amount.sum()
    per = [(_key(k), len(g), g.transaction_amount.sum()) for k, g in _groups(a, "product_category")]
    cents = [round(r[2], 2) for r in per]
    want = [(k, n, s, s / total, 1 + sum(1 for c in cents if c > round(s, 2))) for k, n, s in per]
    same_rows(rows_of(analytics.category_revenue_share(spark, folder)), want)


def test_daily_revenue_change(spark, case):
    folder, items = case
    a = _with_day(_acc(items))
    a = a[a.day.notna()]
    per = a.groupby("day").agg(n=("msg_id", "size"), s=("transaction_amount", "sum"))
    day, last, want, prev = min(per.index), max(per.index), [], None
    while day <= last:
        n, s = (int(per.loc[day, "n"]), float(per.loc[day, "s"])) if day in per.index else (0, 0.0)
        want.append((day, n, s, None if prev is None else s - prev))
        prev, day = s, day + dt.timedelta(days=1)
    same_rows(rows_of(analytics.daily_revenue_change(spark, folder)), want)


def test_top_products(spark, case):
    folder, items = case
    a = _acc(items)
    per = [(_key(k), g.product_name.iloc[0], g.product_category.iloc[0], len(g), g.transaction_amount.sum()) for k, g in _groups(a, "product_id")]
    per.sort(key=lambda r: (-round(r[4], 2), (r[0] or "").encode("utf-8")))
    want = [(i + 1, *r) for i, r in enumerate(per[:20])]
    same_rows(rows_of(analytics.top_products_by_revenue(spark, folder)), [tuple(_none(v) for v in r) for r in want])


def test_user_spend_summary_and_new_users(spark, case):
    folder, items = case
    a = _acc(items)
    want = []
    for k, g in _groups(a, "user_id"):
        t = g.transaction_time.dropna()
        want.append((_key(k), len(g), g.transaction_amount.sum(), g.transaction_amount.mean(), g.transaction_amount.min(), g.transaction_amount.max(),
                     t.min() if len(t) else None, t.max() if len(t) else None, g.product_id.nunique()))
    same_rows(rows_of(analytics.user_spend_summary(spark, folder)), want)
    firsts = [_day(w[6]) for w in want if w[6] is not None]
    same_rows(rows_of(analytics.new_users_daily(spark, folder)), list(pd.Series(firsts).value_counts().items()))


def test_user_purchase_rank(spark, case):
    folder, items = case
    a = _acc(items)
    a["u"] = a.user_id.fillna("\0null")
    want = []
    for u, g in a.groupby("u"):
        per = [(_key(p), len(h), h.transaction_amount.sum()) for p, h in _groups(g, "product_id")]
        for p, n, s in per:
            rank = 1 + sum(1 for _, _, s2 in per if round(s2, 2) > round(s, 2))
            want.append((_key(u), p, n, s, rank))
    same_rows(rows_of(analytics.user_purchase_rank(spark, folder)), want)


def test_running_user_spend(spark, case):
    folder, items = case
    a = _acc(items)
    a = a[a.transaction_time.notna()].copy()
    a["u"] = a.user_id.fillna("\0null")
    want = []
    for _, g in a.groupby("u"):
        for r in g.itertuples():
            total = g.transaction_amount[g.transaction_time <= r.transaction_time].sum()
            want.append((r.user_id, r.product_id, r.transaction_time, r.transaction_amount, total))
    same_rows(rows_of(analytics.running_user_spend(spark, folder)), want)


def expected_sessions(items):
    a = _acc(items)
    a = a[a.transaction_time.notna()].copy()
    a["u"] = a.user_id.fillna("\0null")
    want = []
    for u, g in a.groupby("u"):
        g = g.sort_values("transaction_time")
        no, start, end, n, s = 0, None, None, 0, 0.0
        for r in g.itertuples():
            if end is not None and (r.transaction_time - end).total_seconds() > 1800:
                want.append((_key(u), no, start, end, n, s))
                start, n, s = None, 0, 0.0
            if start is None:
                no, start = no + 1, r.transaction_time
            end, n, s = r.transaction_time, n + 1, s + r.transaction_amount
        want.append((_key(u), no, start, end, n, s))
    return want


def test_user_sessions(spark, case):
    folder, items = case
    same_rows(rows_of(analytics.user_sessions(spark, folder), ["user_id", "session_no", "session_start", "session_end", "transactions", "amount"]), expected_sessions(items))


def test_hot_key_share(spark, case):
    folder, items = case
    wf = items[items.outcome != "malformed"]
    n = len(wf)
    want = []
    for kind, col in (("user", "user_text"), ("product", "product_text")):
        for k, c in wf[col].dropna().value_counts().items():
            if c >= 0.01 * n:
                want.append((kind, k, c, c / n))
    same_rows(rows_of(quality.hot_key_share(spark, folder)), want)


def test_redelivered_and_duplicate_bodies(spark, data_root):
    folder = os.path.join(data_root, "odd")
    topic = pd.read_parquet(os.path.join(folder, "topic_messages.parquet"))
    g = topic.groupby("msg_id").agg(n=("msg_id", "size"), earliest=("publish_time", "min"))
    want = [(m, r["n"], r["earliest"]) for m, r in g[g.n > 1].iterrows()]
    same_rows(rows_of(quality.redelivered_messages(spark, folder)), want)
    topic["v"] = topic.value.apply(bytes)
    want = []
    for v, grp in topic.groupby("v"):
        if grp.msg_id.nunique() > 1:
            want.append((grp.msg_id.min(), grp.msg_id.nunique(), len(grp), grp.publish_time.min(), grp.publish_time.max(), len(v)))
    same_rows(rows_of(quality.duplicate_message_bodies(spark, folder)), want)
