"""Loading folders of delimited files, against a plain parse of each whole file."""

import csv
import io
import json
import os
import random

import pytest
from helpers import rows_of, same_rows
from pyspark.sql import functions as F

from txflow.functions.csv_text import records
from txflow.operators.bulk_load import TRANSACTION_FIELDS, checked_records
from txflow.operators.folder_load import load_folder
from txflow.sources.delimited import folder_records
from txflow.sources.tables import read_csv_files


@pytest.fixture()
def small_splits(spark):
    """Files are split every 200 bytes, in the middle of records and of quoted fields."""
    settings = {"spark.sql.files.maxPartitionBytes": "200", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def put(folder, path, text):
    os.makedirs(os.path.dirname(os.path.join(folder, path)), exist_ok=True)
    with open(os.path.join(folder, path), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def schema_file(folder, fields):
    put(folder, "schema.json", json.dumps({"fields": [{"name": f.name, "type": f.type, "mode": f.mode} for f in fields]}))
    return os.path.join(folder, "schema.json")


@pytest.mark.parametrize("delimiter", [",", "|", "\t"])
def test_split_files_give_the_records_of_whole_ones(spark, workdir, small_splits, delimiter):
    rng = random.Random(5)
    values = ["", "plain", 'say "hi"', "two\nlines", "a,b|c\td", "long " * 60 + "\n" * 3, "é\r\nß", '"', '\n"\n']
    want = []
    for name, end in (("a b+c.csv", "\n"), ("deep/er/b.csv", "\r\n"), ("c.csv", "\n")):
        rows = [[rng.choice(values) for _ in range(rng.randint(2, 5))] for _ in range(60)]
        text = io.StringIO()
        csv.writer(text, delimiter=delimiter, lineterminator=end).writerows([["head", "er"], *rows])
        put(workdir, f"files/{name}", text.getvalue().replace(f"{end}plain", f"{end}{end}plain"))
        want += [(name, n, [v or None for v in row]) for n, row in enumerate(rows, 1)]
    found = folder_records(spark, os.path.join(workdir, "files"), delimiter)
    assert sorted(map(tuple, found.collect())) == sorted(want, key=lambda row: row[:2])


def test_stray_and_unclosed_quotes(spark, workdir, small_splits):
    body = 'h,i\n5" nail,x\n\n"closed" tail,y\n' + 'fill,"er"\n' * 40 + '"never closed,\n' + "more,text\n" * 40
    put(workdir, "files/odd.csv", body)
    whole = spark.createDataFrame([(body,)], "body string").select(F.size(records(F.col("body")))).first()[0]
    found = {row.record_no: row["values"] for row in folder_records(spark, os.path.join(workdir, "files")).collect()}
    assert len(found) == whole - 1 == 43
    assert found[1] == ['5" nail', "x"] and found[2] == ["closed tail", "y"]
    assert len(found[43]) == 1 and found[43][0].endswith("more,text")


def test_load_equals_the_bulk_load(spark, small, workdir):
    drops = read_csv_files(spark, small).where("path like 'loads/%'")
    for row in drops.collect():
        put(workdir, f"files/{row.path}", row.body)
    found = load_folder(spark, os.path.join(workdir, "files"), schema_file(workdir, TRANSACTION_FIELDS), os.path.join(workdir, "table"))
    names = [f.name for f in TRANSACTION_FIELDS]
    want = checked_records(drops)
    good = rows_of(want.where("reason is null"), ["path", "record_no", *names])
    same_rows(rows_of(found.where("reason is null"), ["path", "record_no", *names]), good)
    same_rows(rows_of(found.where("reason is not null"), ["path", "record_no", "reason"]), rows_of(want.where("reason is not null"), ["path", "record_no", "reason"]))
    same_rows(rows_of(spark.read.parquet(os.path.join(workdir, "table")), names), [row[2:] for row in good])


def test_refusals_follow_the_schema(spark, workdir):
    fields = [{"name": "id", "mode": "REQUIRED"}, {"name": "n", "type": "INTEGER"}, {"name": "at", "type": "TIMESTAMP", "mode": "REQUIRED"}]
    put(workdir, "schema.json", json.dumps(fields))
    put(workdir, "files/x.csv", "id;n;at\na;1;2026-01-01T00:00\n;x;\nb;x;\nc;1\nd;1;2026-01-01T00:00;\ne;;soon")
    found = load_folder(spark, f"{workdir}/files", f"{workdir}/schema.json", f"{workdir}/table", ";").orderBy("record_no").collect()
    assert [row.reason for row in found] == [None, "id missing", "n will not cast", "at missing", "too many fields", "at will not cast"]
    assert found[0].n == 1 and all(row.id is row.n is row["at"] is None for row in found[1:])
