"""Holding positional text fields to a declared schema.

A schema is a list of ``{"name", "type", "mode"}`` entries (the JSON schema
file format: types STRING, INTEGER, FLOAT, TIMESTAMP; mode NULLABLE or
REQUIRED).  Text fields bind by position.  A row is refused for having more
fields than columns, else for the first column that is REQUIRED but NULL or
will not cast.  Casts are guarded by patterns because a bare ``try_cast`` reads
``'12d'`` as 12.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from txflow.functions.records import NUMERIC_TEXT, local_datetime_utc

INTEGER_TEXT = r"^[+-]?\d+$"


@dataclass(frozen=True)
class Field:
    name: str
    type: str = "STRING"
    mode: str = "NULLABLE"

    @property
    def required(self) -> bool:
        return self.mode.upper() == "REQUIRED"


def parse_schema(text: str) -> list[Field]:
    """Fields of a JSON schema: a list of entries, or an object that has it under ``fields``."""
    content = json.loads(text)
    entries = content["fields"] if isinstance(content, dict) else content
    return [Field(e["name"], e.get("type", "STRING").upper(), e.get("mode", "NULLABLE").upper()) for e in entries]


def load_schema(path: str) -> list[Field]:
    """Fields of a JSON schema file on the local disk."""
    with open(path, encoding="utf-8") as f:
        return parse_schema(f.read())


def read_schema(spark: SparkSession, path: str) -> list[Field]:
    """Fields of a JSON schema file on any storage that Spark reads."""
    return parse_schema(spark.read.text(path, wholetext=True).first()[0])


SPARK_TYPES = {"STRING": "string", "INTEGER": "bigint", "FLOAT": "double", "TIMESTAMP": "timestamp"}


def cast_text(text: Column, type_name: str) -> Column:
    """Typed value of a text field, NULL when the text does not read as that type."""
    t = type_name.upper()
    if t == "STRING":
        return text
    if t == "INTEGER":
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    if t == "FLOAT":
        return F.when(text.rlike(NUMERIC_TEXT), text.try_cast("double"))
    if t == "TIMESTAMP":
        return local_datetime_utc(text)
    raise ValueError(f"unsupported type {type_name}")


def conform(values: Column, field_count: Column, schema: list[Field]) -> tuple[list[Column], Column]:
    """Typed columns bound by position, and the reason a row is refused (NULL when it is good)."""
    typed = []
    reason = F.when(field_count > len(schema), F.lit("too many fields"))
    for i, field in enumerate(schema):
        text = F.get(values, i)
        value = cast_text(text, field.type)
        typed.append(value.alias(field.name))
        if field.required:
            reason = reason.when(text.isNull(), F.lit(f"{field.name} missing"))
        reason = reason.when(text.isNotNull() & value.isNull(), F.lit(f"{field.name} will not cast"))
    return typed, reason
