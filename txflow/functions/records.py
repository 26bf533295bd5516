"""Column expressions over JSON transaction records: JSON types, amounts, times.

Records are parsed into VARIANTs; ``schema_of_variant`` tells a JSON string
from a number, boolean or null, which the rules need because ids match only
as strings and amounts may be numbers or numeric text.  All of it stays in
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a numeric amount (CSV-style amounts, JSON strings).
NUMERIC_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# ISO-8601 local date-time: 'T' or space, seconds optional, up to six fraction digits, no zone.
LOCAL_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?$"

# Lookup attributes written into a record, in table order.
ENRICHED_FIELDS = ("user_name", "user_email", "product_name", "product_category")

_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def json_type_of_schema(schema: Column) -> Column:
    """Coarse JSON type from a ``schema_of_variant`` string (NULL stays NULL).

    Compute the schema string once in its own column and pass that column
    here: a conditional chain re-evaluates an inline expression per branch.
    """
    return (
        F.when(schema.isNull(), F.lit(None).cast("string"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.rlike(_NUMBER_TYPE), F.lit("number"))
        .otherwise(F.lower(schema))
    )


def local_datetime_utc(text: Column) -> Column:
    """Read ISO-8601 local date-time text as a UTC TIMESTAMP; anything else gives NULL.

    The zone is written into the text before the cast, so the result does not
    depend on the session time zone.
    """
    ok = text.rlike(LOCAL_DATETIME)
    zoned = F.concat(text, F.when(F.length(text) == 16, F.lit(":00Z")).otherwise(F.lit("Z")))
    return F.when(ok, zoned.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP (jobs pin the session zone to UTC)."""
    return F.to_date(ts)
