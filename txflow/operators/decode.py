"""Decode topic messages into items.

A message payload is meant to be one UTF-8 JSON object.  It may also be a
whole API response (a JSON array of records) or garbage.  Decoding yields one
*item* per record: an object payload is one item, an array gives one item per
element (none when empty), and anything else is one malformed item.  Items
keep the message id and publish time, so every delivery of a message counts.

Each payload is parsed once with ``try_parse_json``, below a generator that
emits the items; per-item work only touches the item's own element.  Nothing
leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txflow.functions.records import json_type_of_schema


def element_text(element: Column, kind: Column, raw: Column, index: Column) -> Column:
    """JSON text of an array element of the given kind.

    Objects keep the text ``from_json`` gives them (numbers as written, so
    ``97.0`` stays a float); other elements are printed from their VARIANT.
    """
    return F.when(kind == "object", F.coalesce(F.get(raw, index), F.to_json(element))).otherwise(F.to_json(element))


def standard_base64(value: Column) -> Column:
    """Standard base64 of bytes on one line (Spark's ``base64`` wraps long output MIME-style)."""
    return F.regexp_replace(F.base64(value), r"[\r\n]", "")


def split_json(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """One row per element of a JSON text column.

    Adds ``_text, _parsed, _shape, _raw, _pos, _elem, _kind``.  ``_shape`` is
    'array', 'object', 'scalar' or 'invalid' for the whole text; an array
    gives one row per element, anything else one row with a NULL element.
    An empty array gives one row with NULL ``_pos`` (consumers drop it, or
    count it as an input without elements).  ``_kind`` is the element's JSON
    type.  The text is parsed once, below the generator, so per-element work
    never re-parses the whole text.
    """
    staged = df.select(*keep, F.col(text).alias("_text"), F.try_parse_json(F.col(text)).alias("_parsed"))
    first = F.substring(F.ltrim(F.col("_text"), F.lit(" \t\r\n")), 1, 1)
    shape = (
        F.when(F.col("_parsed").isNull(), F.lit("invalid"))
        .when(first == "[", F.lit("array"))
        .when(first == "{", F.lit("object"))
        .otherwise(F.lit("scalar"))
    )
    staged = staged.withColumn("_shape", shape)
    staged = staged.withColumn(
        "_raw", F.from_json(F.when(F.col("_shape") == "array", F.col("_text")), "array<string>")
    ).withColumn(
        "_elems",
        F.when(F.col("_shape") == "array", F.col("_parsed").cast("array<variant>")).otherwise(
            F.array(F.lit(None).cast("variant"))
        ),
    )
    exploded = staged.select(
        *keep, "_text", "_parsed", "_shape", "_raw", F.posexplode_outer("_elems").alias("_pos", "_elem")
    )
    typed = exploded.withColumn("_elem_schema", F.schema_of_variant(F.col("_elem")))
    return typed.withColumn("_kind", json_type_of_schema(F.col("_elem_schema"))).drop("_elem_schema")


def decode_items(messages: DataFrame, keep: tuple[str, ...] = ("msg_id", "publish_time")) -> DataFrame:
    """Messages to items: ``keep`` columns plus ``item_index, malformed, item_text, item``.

    ``item`` is the parsed VARIANT of a well-formed item (NULL when malformed).
    Bytes that are not UTF-8 become one malformed item whose text is their
    standard base64; other unparseable payloads keep their decoded text.
    """
    keep = list(keep)
    text = F.col("value").cast("string")
    staged = messages.select(*keep, "value", F.when(F.is_valid_utf8(text), text).alias("_utf8"))
    split = split_json(staged, "_utf8", keep + ["value"]).where(F.col("_pos").isNotNull())
    in_array = F.col("_shape") == "array"
    return split.select(
        *keep,
        F.col("_pos").cast("int").alias("item_index"),
        F.when(in_array, F.col("_kind") != "object").otherwise(F.col("_shape") != "object").alias("malformed"),
        F.when(F.col("_text").isNull(), standard_base64(F.col("value")))
        .when(in_array, element_text(F.col("_elem"), F.col("_kind"), F.col("_raw"), F.col("_pos")))
        .otherwise(F.col("_text"))
        .alias("item_text"),
        F.when(in_array & (F.col("_kind") == "object"), F.col("_elem"))
        .when(F.col("_shape") == "object", F.col("_parsed"))
        .alias("item"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """``msg_id, publish_time, item_index, malformed, item_text``: one row per item."""
    return decode_items(messages).select("msg_id", "publish_time", "item_index", "malformed", "item_text")
