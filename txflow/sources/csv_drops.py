"""CSV drops: export files (records for the topic) and load files (bulk loads).

The drops table has one row per file (``path, modified_at, body``).  A path
starting ``exports/`` holds records named by its own header line; one
starting ``loads/`` holds ``transaction_data`` rows bound by position.
Each file is parsed inside the task that reads it; files are independent,
so the work spreads over as many tasks as the drops table has partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txflow.functions.csv_text import field_by_name, fields, first_line, raw_fields, records

EXPORT_FIELDS = ("user_id", "product_id", "transaction_amount", "transaction_time", "channel", "note")


def is_export(path):
    return path.startswith("exports/")


def is_load(path):
    return path.startswith("loads/")


def parsed_files(drops: DataFrame) -> DataFrame:
    """Per file: ``path, header (values), rows`` where rows is ARRAY<ARRAY<STRING>> of later records' values.

    The records are found once per file (one projection), then split into
    the header and the rest.
    """
    found = drops.select("path", records(F.col("body")).alias("_recs"))
    return found.select(
        "path",
        fields(F.get("_recs", F.lit(0))).alias("header"),
        F.transform(F.slice("_recs", 2, 2147483646), fields).alias("rows"),
    )


def export_records(drops: DataFrame) -> DataFrame:
    """One row per export record: ``path, record_no`` and the named fields as text."""
    files = parsed_files(drops.where(is_export(F.col("path"))))
    exploded = files.select("path", "header", F.posexplode("rows").alias("_pos", "_values"))
    return exploded.select(
        "path",
        (F.col("_pos") + 1).cast("bigint").alias("record_no"),
        *[field_by_name(F.col("header"), F.col("_values"), name).alias(name) for name in EXPORT_FIELDS],
    )


def export_message_rows(drops: DataFrame) -> DataFrame:
    """``source, source_ref, position, first, text``: one row per export record, as its JSON message text.

    Each record becomes one object with one member per header column: the
    field text unchanged, empty or missing fields as JSON null, surplus
    fields dropped.  A column without a name has no member, and of columns
    with the same name the first counts.  A file without records gives one row with NULL text.
    The header is parsed below the generator, once per file.
    """
    files = parsed_files(drops.where(is_export(F.col("path"))))
    exploded = files.select("path", "header", F.posexplode_outer("rows").alias("_pos", "_values"))
    members = F.transform("header", lambda name, i: F.struct(name.alias("name"), F.get("_values", i).alias("value"), i.alias("at")))
    named = F.filter(members, lambda m: m["name"].isNotNull() & (F.array_position("header", m["name"]) == m["at"] + 1))
    as_object = F.map_from_arrays(F.transform(named, lambda m: m["name"]), F.transform(named, lambda m: m["value"]))
    return exploded.select(
        F.lit("csv").alias("source"),
        F.col("path").alias("source_ref"),
        F.coalesce(F.col("_pos"), F.lit(0)).cast("bigint").alias("position"),
        F.coalesce(F.col("_pos"), F.lit(0)).eqNullSafe(0).alias("first"),
        F.when(F.col("_pos").isNotNull(), F.to_json(as_object)).alias("text"),
    )


def file_audit(drops: DataFrame) -> DataFrame:
    """Per file: kind, header line, header field count, records, short and long records."""
    recs = records(F.col("body"))
    counts = F.transform(F.slice(recs, 2, 2147483646), lambda r: F.size(raw_fields(r)))
    header_fields = F.size(raw_fields(first_line(F.col("body"))))
    with_counts = drops.select(
        "path",
        F.regexp_extract("path", r"^([^/]*)", 1).alias("kind"),
        first_line(F.col("body")).alias("header"),
        header_fields.cast("int").alias("header_fields"),
        counts.alias("_counts"),
    )
    return with_counts.select(
        "path",
        "kind",
        "header",
        "header_fields",
        F.size("_counts").cast("bigint").alias("records"),
        F.size(F.filter("_counts", lambda c: c < F.col("header_fields"))).cast("bigint").alias("short_records"),
        F.size(F.filter("_counts", lambda c: c > F.col("header_fields"))).cast("bigint").alias("long_records"),
    )
