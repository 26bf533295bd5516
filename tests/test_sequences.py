"""Bucketed running totals and gap sessions against brute force, with a hot key and boundary cases."""

import datetime as dt
import random

from helpers import rows_of, same_rows
from txflow.operators.sequences import gap_sessions, running_total

BASE = dt.datetime(2026, 1, 5, 9, 50, tzinfo=dt.timezone.utc)


def _rows():
    # Made-up transactions: one hot user with most rows, sessions crossing hour
    # boundaries, gaps of exactly 30 minutes, repeated timestamps and a NULL user.
    rng = random.Random(5)
    rows = []
    t = BASE
    for _ in range(400):
        t += dt.timedelta(seconds=rng.choice([1, 60, 600, 1800, 1800, 1801, 3 * 3600]))
        rows.append(("hot", t, round(rng.uniform(1, 50), 2)))
        if rng.random() < 0.1:
            rows.append(("hot", t, 10.0))
    for user in ("a", "b", None):
        t = BASE
        for _ in range(15):
            t += dt.timedelta(minutes=rng.choice([5, 29, 30, 31, 90]))
            rows.append((user, t, 5.0))
    return rows


def _brute_running(rows):
    return [(u, t, a, sum(a2 for u2, t2, a2 in rows if u2 == u and t2 <= t)) for u, t, a in rows]


def _brute_sessions(rows):
    out = []
    for user in {u for u, _, _ in rows}:
        mine = sorted((t, a) for u, t, a in rows if u == user)
        no, start, end, n, total = 0, None, None, 0, 0.0
        for t, a in mine:
            if end is not None and (t - end).total_seconds() > 1800:
                out.append((user, no, start, end, n, total))
                start = None
            if start is None:
                no, start, n, total = no + 1, t, 0, 0.0
            end, n, total = t, n + 1, total + a
        out.append((user, no, start, end, n, total))
    return out


def test_running_total_with_hot_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "user_id string, t timestamp, amount double")
    got = running_total(df, "user_id", "t", "amount", bucket_seconds=600)
    same_rows(rows_of(got, ["user_id", "t", "amount", "running_total"]), _brute_running(rows))


def test_gap_sessions_with_hot_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "user_id string, t timestamp, amount double")
    got = gap_sessions(df, "user_id", "t", "amount", 1800, bucket_seconds=600)
    same_rows(
        rows_of(got, ["user_id", "session_no", "session_start", "session_end", "transactions", "amount"]),
        _brute_sessions(rows),
    )


def test_interval_merge_matches_brute_sessions():
    import numpy as np

    from txflow.streaming.jobs import merge_intervals

    rows = [r for r in _rows() if r[0] == "hot"]
    micros = np.array([int(t.timestamp() * 1_000_000) for _, t, _ in rows], dtype=np.int64)
    amounts = np.array([a for _, _, a in rows])
    # Feed half the rows as already-merged sessions, the rest as single points.
    half = len(rows) // 2
    s0, e0, c0, a0 = merge_intervals(micros[:half], micros[:half].copy(), np.ones(half, dtype=np.int64), amounts[:half])
    s = np.concatenate([s0, micros[half:]])
    e = np.concatenate([e0, micros[half:]])
    c = np.concatenate([c0, np.ones(len(rows) - half, dtype=np.int64)])
    a = np.concatenate([a0, amounts[half:]])
    got = list(zip(*merge_intervals(s, e, c, a)))
    want = sorted(_brute_sessions(rows), key=lambda r: r[2])
    assert len(got) == len(want)
    for (gs, ge, gc, ga), (_, _, ws, we, wc, wa) in zip(got, want):
        assert gs == int(ws.timestamp() * 1_000_000) and ge == int(we.timestamp() * 1_000_000)
        assert gc == wc and abs(ga - wa) < 1e-6


def test_sessions_shuffle_the_rows_once(spark, capsys):
    df = spark.createDataFrame(_rows(), "user_id string, t timestamp, amount double")
    gap_sessions(df, "user_id", "t", "amount", 1800).explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Scan ExistingRDD[user_id" in plan  # the rows themselves, not a stored copy
    assert plan.count("Exchange hashpartitioning") == 2  # by user and hour, then the few sessions by user


def test_sessions_of_a_missing_key_and_at_equal_times(spark):
    at = BASE
    rows = [(None, at, 1.0), (None, at, 2.0), (None, at + dt.timedelta(minutes=30), 4.0), (None, at + dt.timedelta(minutes=61), 8.0)]
    df = spark.createDataFrame(rows, "user_id string, t timestamp, amount double")
    got = gap_sessions(df, "user_id", "t", "amount", 1800).orderBy("session_no").collect()
    assert [(r.user_id, r.session_no, r.transactions, r.amount) for r in got] == [(None, 1, 3, 7.0), (None, 2, 1, 8.0)]
