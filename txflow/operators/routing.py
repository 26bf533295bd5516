"""Ordered routing of transaction items.

Every item gets exactly one outcome; the first rule that fails decides:

1. ``malformed``          - the payload or element is not a JSON object
2. ``unknown_user``       - ``user_id`` is not a JSON string equal to a lookup key
                            (absent or JSON null matches a NULL key)
3. ``unknown_product``    - the same for ``product_id``
4. ``amount_not_numeric`` - ``transaction_amount`` is neither a JSON number nor numeric text
5. ``below_threshold``    - the amount is below the threshold (10 by default; 10 passes)
6. ``accepted``

The rules are one ``CASE`` over columns produced by two lookup probes, so
the topic is scanned once and the routing fuses into the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txflow.functions.records import ENRICHED_FIELDS, NUMERIC_TEXT, json_type_of_schema, local_datetime_utc
from txflow.operators.lookups import PRODUCTS, USERS, probe

DEFAULT_THRESHOLD = 10.0

ACCEPTED = "accepted"
MALFORMED = "malformed"
UNKNOWN_USER = "unknown_user"
UNKNOWN_PRODUCT = "unknown_product"
AMOUNT_NOT_NUMERIC = "amount_not_numeric"
BELOW_THRESHOLD = "below_threshold"

OUTCOMES = (ACCEPTED, MALFORMED, UNKNOWN_USER, UNKNOWN_PRODUCT, AMOUNT_NOT_NUMERIC, BELOW_THRESHOLD)
REJECTIONS = OUTCOMES[1:]

TRANSACTION_COLUMNS = (
    "user_id",
    "user_name",
    "user_email",
    "product_id",
    "product_name",
    "product_category",
    "transaction_amount",
    "transaction_time",
)

_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
#: A number that Python prints just as it stands here.
_PRINTED_AS_WRITTEN = r"^-?([1-9]\d{0,14}\.(\d*[1-9]|0)|0\.(?!0000)\d*[1-9])$"
_NUMBER_PARTS = r"^(-?)(\d+)\.?(\d*)(?:E(-?\d+))?$"


def python_float_text(number: Column) -> Column:
    """How Python prints the float that a decimal or DOUBLE text such as ``9.50`` or ``1.5E7`` stands for.

    The digits stay and are laid out anew: plainly from 0.0001 up to 1e16
    (``9.5``, ``5.0``, ``15000000.0``), else with an exponent (``1e-05``).  Each
    step is a function over an array of one element, so that what it mentions
    many times is worked out once.  Most amounts are written as Python prints them and stay as they are.
    """
    parts = [F.regexp_extract(number, _NUMBER_PARTS, i).alias(name) for i, name in enumerate(("sign", "whole", "fraction", "exponent"), 1)]
    anew = F.get(F.transform(F.transform(F.array(F.struct(*parts)), _digits_and_point), _laid_out), F.lit(0))
    return F.when(number.rlike(_PRINTED_AS_WRITTEN), number).otherwise(anew)


def _digits_and_point(parts: Column) -> Column:
    """The value is 0.<digits> times ten to the power of ``point``."""
    written = F.concat(parts["whole"], parts["fraction"])
    leading = F.length(written) - F.length(F.ltrim(written, F.lit("0")))
    point = F.length(parts["whole"]) - leading + F.coalesce(parts["exponent"].try_cast("int"), F.lit(0))
    return F.struct(parts["sign"].alias("sign"), F.trim(written, F.lit("0")).alias("digits"), point.alias("point"))


def _laid_out(value: Column) -> Column:
    digits, point = value["digits"], value["point"]
    split = F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits)))
    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= F.length(digits), F.concat(F.rpad(digits, point, F.lit("0")), F.lit(".0")))
        .otherwise(split)
    )
    mantissa = F.concat(F.substring(digits, 1, 1), F.when(F.length(digits) > 1, F.concat(F.lit("."), F.substring(digits, F.lit(2), F.length(digits)))).otherwise(""))
    power = F.concat(F.when(point < 1, "e-").otherwise("e+"), F.format_string("%02d", F.abs(point - 1)))
    laid_out = F.when(digits == "", "0.0").when(point.between(-3, 16), plain).otherwise(F.concat(mantissa, power))
    return F.concat(value["sign"], laid_out)


def number_as_written(member: str, value: Column) -> Column:
    """The digits an item's text has for a numeric member (``12.0``, ``1e3``); NULL if they aren't those of ``value``.

    A nested member of the same name may come first in the text, hence the comparison.
    The array of one element lets the text be searched once.  It also keeps the
    reading of fields out of the method that Spark generates for the joins: the
    JVM leaves a method of over 8,000 bytes uncompiled, and both together are larger.
    """
    found = F.regexp_extract("item_text", rf'"{member}"\s*:\s*(-?\d[\d.eE+-]*)', 1)
    checked = F.transform(F.array(found), lambda written: F.when(written.try_cast("double") == F.variant_get(value, "$", "double"), written))
    return F.get(checked, F.lit(0))


def record_fields(items: DataFrame) -> DataFrame:
    """Add typed record fields read from each item's VARIANT.

    ``user_text``/``product_text``: the id as text (string, JSON text, or NULL).
    ``user_key``/``product_key``: the id when it is a JSON string, else NULL.
    ``user_can``/``product_can``: whether the id may match a lookup key at all.
    ``amount_text``: the amount's text; ``amount``: its DOUBLE.
    ``amount_is_float``: whether the amount is a JSON number with a fraction or an exponent.
    ``transaction_time``: ISO local date-time text read as UTC.

    The work is staged: members are extracted once, their types read once,
    and only then combined, so no conditional branch repeats a lookup.  Types and
    strings pass through a generator, below which no filter is pushed: a filter
    on a field would otherwise carry copies of all the steps behind it.
    """
    members = {"user": "user_id", "product": "product_id", "amount": "transaction_amount", "time": "transaction_time"}
    staged = items.withColumns({f"_{k}": F.variant_get(F.col("item"), f"$.{m}", "variant") for k, m in members.items()})
    staged = staged.withColumns({f"_{k}_schema": F.schema_of_variant(F.col(f"_{k}")) for k in members})
    read = {f"_{k}_kind": json_type_of_schema(F.col(f"_{k}_schema")) for k in members}
    read |= {f"_{k}_str": F.when(F.col(f"_{k}_schema") == "STRING", F.variant_get(F.col(f"_{k}"), "$", "string")) for k in members}
    read["_amount_json"] = F.to_json(F.col("_amount"))
    staged = staged.select("*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in read.items()]))))
    cols = {}
    for name in ("user", "product"):
        kind, text = F.col(f"_{name}_kind"), F.col(f"_{name}_str")
        cols[f"{name}_text"] = (
            F.when(kind == "string", text)
            .when(kind.isNull() | (kind == "null"), F.lit(None).cast("string"))
            .when(kind == "number", F.coalesce(number_as_written(members[name], F.col(f"_{name}")), F.to_json(F.col(f"_{name}"))))
            .otherwise(F.to_json(F.col(f"_{name}")))
        )
        cols[f"{name}_key"] = text
        cols[f"{name}_can"] = ~F.col("malformed") & (kind.isNull() | kind.isin("string", "null"))
    a, a_kind, a_text = F.col("_amount"), F.col("_amount_kind"), F.col("_amount_str")
    integral = F.col("_amount_schema").rlike(_INTEGER_TYPE)
    numeric_text = a_text.rlike(NUMERIC_TEXT)
    a_json = F.col("_amount_json")
    # Reading a decimal's text is far cheaper than converting its VARIANT, which is left for what has no such text.
    a_double = F.coalesce(a_json.try_cast("double"), F.variant_get(a, "$", "double"))
    # Up to 15 digits a decimal text is the shortest that reads back as its float; longer ones are rounded to it.
    short = (F.length(a_json) <= 15) | (F.length(F.regexp_replace(a_json, r"^-?0*\.?0*|\.", "")) <= 15)
    cols["amount_text"] = (
        F.when(a_kind == "string", a_text)
        .when((a_kind == "number") & (integral | short), a_json)
        .when(a_kind == "number", a_double.cast("string"))
    )
    cols["amount_is_float"] = (a_kind == "number") & ~integral
    cols["amount"] = F.when(a_kind == "number", a_double).when(numeric_text, a_text.try_cast("double"))
    cols["transaction_time"] = local_datetime_utc(F.col("_time_str"))
    scratch = [c for c in staged.columns if c.startswith("_") and c not in items.columns]
    return staged.withColumns(cols).drop(*scratch)


def outcome_column(threshold: float = DEFAULT_THRESHOLD) -> Column:
    return (
        F.when(F.col("malformed"), F.lit(MALFORMED))
        .when(~F.col("user_hit"), F.lit(UNKNOWN_USER))
        .when(~F.col("product_hit"), F.lit(UNKNOWN_PRODUCT))
        .when(F.col("amount").isNull(), F.lit(AMOUNT_NOT_NUMERIC))
        .when(F.col("amount") < F.lit(float(threshold)), F.lit(BELOW_THRESHOLD))
        .otherwise(F.lit(ACCEPTED))
    )


def enrich(items: DataFrame, users: DataFrame, products: DataFrame, at: Column | None = None) -> DataFrame:
    """Probe both collapsed lookups for every item (malformed items never match); with ``at``, lookup histories."""
    fielded = record_fields(items)
    with_users = probe(fielded, users, USERS, F.col("user_key"), F.col("user_can"), "user", at)
    return probe(with_users, products, PRODUCTS, F.col("product_key"), F.col("product_can"), "product", at)


def route(
    items: DataFrame,
    users: DataFrame,
    products: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    at: Column | None = None,
) -> DataFrame:
    """Enriched items with an ``outcome`` column."""
    return enrich(items, users, products, at).withColumn("outcome", outcome_column(threshold))


def output_rows(routed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """What both output tables need of each item: ``outcome``, the ``transaction_data`` columns and, of rejected
    items alone, ``error_message`` and ``original_record``; before them the columns to ``keep``."""
    outcome = F.col("outcome")
    amount_rule = outcome.isin(AMOUNT_NOT_NUMERIC, BELOW_THRESHOLD)
    record = F.when(amount_rule, enriched_record_json(F.col("item"))).otherwise(F.col("item_text"))
    return routed.select(
        *keep,
        "outcome",
        F.col("user_key").alias("user_id"),
        "user_name",
        "user_email",
        F.col("product_key").alias("product_id"),
        "product_name",
        "product_category",
        F.col("amount").alias("transaction_amount"),
        "transaction_time",
        error_message_column().alias("error_message"),
        F.when(outcome != ACCEPTED, record).alias("original_record"),
    )


def accepted_rows(outputs: DataFrame) -> DataFrame:
    """The ``transaction_data`` rows among :func:`output_rows`."""
    return outputs.where(F.col("outcome") == ACCEPTED).select(*TRANSACTION_COLUMNS)


def rejected_rows(outputs: DataFrame, clock: Column | None = None) -> DataFrame:
    """The ``error_logs`` rows among :func:`output_rows`: reason, original record, time.

    ``clock`` is the run's time (``current_timestamp()`` by default, one value
    per query); no column is ever NULL.
    """
    clock = F.current_timestamp() if clock is None else clock
    return outputs.where(F.col("outcome") != ACCEPTED).select(
        "error_message", "original_record", clock.cast("timestamp").alias("error_time")
    )


def transaction_rows(routed: DataFrame) -> DataFrame:
    """The ``transaction_data`` rows of accepted items."""
    return accepted_rows(output_rows(routed))


def error_rows(routed: DataFrame, clock: Column | None = None) -> DataFrame:
    """The ``error_logs`` rows of rejected items."""
    return rejected_rows(output_rows(routed), clock)


def enriched_record_json(item: Column) -> Column:
    """The record with the four lookup attributes set (JSON null for NULL), other members kept."""
    members = item.cast("map<string,variant>")
    kept = F.map_filter(members, lambda k, v: ~k.isin(*ENRICHED_FIELDS))
    added = F.create_map(*[x for f in ENRICHED_FIELDS for x in (F.lit(f), F.col(f).cast("variant"))])
    return F.to_json(F.map_concat(kept, added))


def error_message_column() -> Column:
    outcome, amount = F.col("outcome"), F.col("amount_text")
    printed = F.when(F.col("amount_is_float"), python_float_text(amount)).otherwise(amount)
    return (
        F.when(outcome == MALFORMED, F.lit("Malformed message"))
        .when(
            outcome == UNKNOWN_USER,
            F.concat(F.lit("User ID "), F.coalesce(F.col("user_text"), F.lit("None")), F.lit(" not found in user lookup")),
        )
        .when(
            outcome == UNKNOWN_PRODUCT,
            F.concat(
                F.lit("Product ID "), F.coalesce(F.col("product_text"), F.lit("None")), F.lit(" not found in product lookup")
            ),
        )
        .when(outcome == AMOUNT_NOT_NUMERIC, F.lit("Transaction amount missing or not numeric"))
        .when(
            outcome == BELOW_THRESHOLD,
            F.concat(F.lit("Transaction amount "), printed, F.lit(" below threshold")),
        )
    )
