"""CSV drops: parsing against Python's csv module, the audit, and bulk-load rules and writes."""

import csv
import io
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import rows_of, same_rows
from txflow.functions.csv_text import fields, records
from txflow.functions.schema import Field, conform
from txflow.operators.bulk_load import BadRecords, bulk_load, checked_records, good_rows, rejects
from txflow.plans import files
from txflow.sources.csv_drops import EXPORT_FIELDS
from txflow.sources.warehouse import read_rejects, read_transactions


def _python_records(body):
    return [r for r in csv.reader(io.StringIO(body, newline="")) if r]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def drops(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, pd.read_parquet(os.path.join(folder, "csv_files.parquet"))


def test_records_match_python_csv(spark, drops):
    folder, table = drops
    got = {
        r.path: r.recs
        for r in spark.read.parquet(os.path.join(folder, "csv_files.parquet"))
        .select("path", F.transform(records(F.col("body")), fields).alias("recs"))
        .collect()
    }
    for path, body in zip(table.path, table.body):
        want = [[v if v != "" else None for v in rec] for rec in _python_records(body)]
        assert [list(r) for r in got[path]] == want, path


def test_export_scan(spark, drops):
    folder, table = drops
    want = []
    for path, body in zip(table.path, table.body):
        if not path.startswith("exports/"):
            continue
        recs = _python_records(body)
        header = recs[0]
        for no, rec in enumerate(recs[1:], start=1):
            named = {h: (rec[i] if i < len(rec) and rec[i] != "" else None) for i, h in enumerate(header)}
            want.append((path, no, *[named.get(f) for f in EXPORT_FIELDS]))
    same_rows(rows_of(files.csv_export_scan(spark, folder)), want)


def test_file_audit(spark, drops):
    folder, table = drops
    want = []
    for path, body in zip(table.path, table.body):
        recs = _python_records(body)
        header_line = body.splitlines()[0] if body else ""
        hf = len(next(csv.reader([header_line]))) if header_line else 1
        later = recs[1:]
        want.append((path, path.split("/")[0], header_line, hf, len(later), sum(len(r) < hf for r in later), sum(len(r) > hf for r in later)))
    same_rows(rows_of(files.csv_file_audit(spark, folder)), want)


def test_bulk_load_rules(spark, drops):
    folder, table = drops
    import brute

    want_good, want_bad = [], []
    for path, body in zip(table.path, table.body):
        if not path.startswith("loads/"):
            continue
        for no, rec in enumerate(_python_records(body)[1:], start=1):
            vals = [v if v != "" else None for v in rec] + [None] * max(0, 8 - len(rec))
            amount, when = vals[6], vals[7]
            if len(rec) > 8:
                want_bad.append((path, no, len(rec), "too many fields"))
            elif amount is not None and not brute.NUMERIC.match(amount):
                want_bad.append((path, no, len(rec), "transaction_amount will not cast"))
            elif when is not None and brute.parse_time(when) is None:
                want_bad.append((path, no, len(rec), "transaction_time will not cast"))
            else:
                want_good.append((*vals[:6], None if amount is None else float(amount), brute.parse_time(when)))
    same_rows(rows_of(files.bulk_load_rejects(spark, folder)), want_bad)
    same_rows(rows_of(files.bulk_load_csv(spark, folder)), want_good)
    pruned = files.bulk_load_rejects(spark, folder).select("reason")
    assert pruned.count() == len(want_bad)


# Made-up people rows covering short, long, uncastable and quoted lines.
PEOPLE = 'name,age,city\nAda,36,London\nBo,41\nCy,29,Oslo,extra\nDi,abc,Rome\n"E, ""F""",50,Lima\nGus,,Bern\nHal,7,Riga,\n'
PEOPLE_SCHEMA = [Field("name", "STRING", "REQUIRED"), Field("age", "INTEGER", "REQUIRED"), Field("city", "STRING", "NULLABLE")]


def test_schema_conform_people(spark):
    df = spark.createDataFrame([("loads/people.csv", PEOPLE)], "path string, body string")
    recs = df.select(F.posexplode(F.slice(records(F.col("body")), 2, 100)).alias("pos", "rec"))
    parsed = recs.select("pos", fields(F.col("rec")).alias("v")).withColumn("n", F.size("v"))
    typed, reason = conform(F.col("v"), F.col("n"), PEOPLE_SCHEMA)
    got = {r.pos: r for r in parsed.select("pos", reason.alias("reason"), *typed).collect()}
    assert got[0].reason is None and got[0].age == 36
    assert got[1].reason is None and got[1].city is None
    assert got[2].reason == "too many fields"
    assert got[3].reason == "age will not cast"
    assert got[4].reason is None and got[4].name == 'E, "F"'
    assert got[5].reason == "age missing"
    assert got[6].reason == "too many fields"


def test_bulk_load_writes(spark, data_root, workdir):
    folder = os.path.join(data_root, "sf0.01")
    drops = spark.read.parquet(os.path.join(folder, "csv_files.parquet"))
    with pytest.raises(BadRecords):
        bulk_load(spark, drops, workdir)
    assert read_transactions(spark, workdir).count() == 0
    good = good_rows(checked_records(drops)).count()
    bad = rejects(checked_records(drops)).count()
    n, refused = bulk_load(spark, drops, workdir, quarantine=True)
    assert n == good and refused.count() == bad
    bulk_load(spark, drops, workdir, quarantine=True)
    assert read_transactions(spark, workdir).count() == 2 * good
    assert read_rejects(spark, workdir).count() == 2 * bad


def test_schema_file_drives_conformance(spark, workdir):
    import json

    from txflow.functions.schema import load_schema

    path = os.path.join(workdir, "people.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump(
            [
                {"name": "name", "type": "STRING", "mode": "REQUIRED"},
                {"name": "age", "type": "INTEGER", "mode": "REQUIRED"},
                {"name": "city", "type": "STRING", "mode": "REQUIRED"},
            ],
            f,
        )
    schema = load_schema(path)
    assert [(s.name, s.type, s.required) for s in schema] == [("name", "STRING", True), ("age", "INTEGER", True), ("city", "STRING", True)]
    df = spark.createDataFrame([("loads/people.csv", PEOPLE)], "path string, body string")
    recs = df.select(F.posexplode(F.slice(records(F.col("body")), 2, 100)).alias("pos", "rec"))
    parsed = recs.select("pos", fields(F.col("rec")).alias("v")).withColumn("n", F.size("v"))
    typed, reason = conform(F.col("v"), F.col("n"), schema)
    got = {r.pos: r.reason for r in parsed.select("pos", reason.alias("reason")).collect()}
    assert got[1] == "city missing"
    assert got[0] is None and got[4] is None
