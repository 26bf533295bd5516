"""Inputs at the edge of what the sources accept, and outputs on different paths.  All texts here are made up."""

import csv
import io
import json

import pytest
from pyspark.sql import functions as F

from txflow.functions.csv_text import fields, records
from txflow.functions.schema import load_schema
from txflow.operators.ranking import global_row_number
from txflow.sources.csv_drops import export_message_rows
from txflow.sources.warehouse import append_errors, read_errors, write_load


def test_ranks_are_unique_and_complete_over_many_rows(spark):
    rows = spark.range(120_000).select((F.hash("id") % 500).alias("items"), F.col("id").alias("key"), F.lit("x").alias("other"))
    ranked = global_row_number(rows, [F.col("items").desc(), F.col("key").asc()], partitions=16)
    got = ranked.agg(F.min("rank"), F.max("rank"), F.countDistinct("rank"), F.count("*")).first()
    assert tuple(got) == (1, 120_000, 120_000, 120_000)


@pytest.mark.parametrize(
    "text",
    ['a,b\n1,5" nail\n2,plain\n3,6" nail\n4,end', 'a,b\r\n"x\r\ny","q""q"\r\n2,\r\n', 'a,b\n1,"never closed, 2\n3'],
)
def test_csv_records_match_the_csv_module(spark, text):
    found = spark.createDataFrame([(text,)], "body string").select(F.transform(records(F.col("body")), fields).alias("r")).first().r
    want = [[value or None for value in row] for row in csv.reader(io.StringIO(text, newline="")) if row]
    assert found == want


def test_odd_export_files_give_messages(spark):
    drops = spark.createDataFrame(
        [("exports/1/empty.csv", ""), ("exports/1/comma.csv", "user_id,\nU1,x"), ("exports/1/twice.csv", "a,a\n1,2")],
        "path string, body string",
    )
    got = {row.source_ref: row.text for row in export_message_rows(drops).collect()}
    assert got["exports/1/empty.csv"] is None
    assert json.loads(got["exports/1/comma.csv"]) == {"user_id": "U1"}
    assert json.loads(got["exports/1/twice.csv"]) == {"a": "1"}


@pytest.mark.parametrize("scheme", ["", "file:"])
def test_written_loads_read_back_and_are_replaced(spark, tmp_path, scheme):
    root = f"{scheme}{tmp_path}/tables"
    assert read_errors(spark, root).count() == 0
    rows = spark.sql("select 'why' error_message, '{}' original_record, current_timestamp() error_time")
    append_errors(rows, root, "one")
    append_errors(rows, root, "two")
    assert read_errors(spark, root).count() == 2
    write_load(rows.limit(0), f"{root}/error_logs", "two")
    assert [row.load_id for row in read_errors(spark, root, with_load=True).collect()] == ["one"]


def test_schema_file_with_a_fields_list(tmp_path):
    entries = [{"name": "name", "type": "string", "mode": "required"}, {"name": "age", "type": "INTEGER"}]
    for content in (entries, {"fields": entries}):
        (tmp_path / "schema.json").write_text(json.dumps(content))
        found = load_schema(str(tmp_path / "schema.json"))
        assert [(f.name, f.type, f.required) for f in found] == [("name", "STRING", True), ("age", "INTEGER", False)]
