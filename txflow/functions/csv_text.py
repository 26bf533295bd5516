"""RFC 4180 parsing of CSV text held in a string column.

A CSV drop arrives as one row per file with its whole text.  Records are
found with one regular expression (quoted fields may hold commas, doubled
quotes and line breaks; CR and LF end a record outside them; blank lines
match nothing), and fields with another.  Fields may have another delimiter.  A quote opens a quoted field only
where the field begins; anywhere else it is text, as in ``5" nail``.  A quoted
field that is never closed reaches to the end of the text.  The patterns use possessive
quantifiers, so the JVM regex engine never backtracks through a long field.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_pattern(delimiter: str) -> str:
    """One field: quoted (with whatever follows the closing quote), plain, or empty."""
    end = rf"{re.escape(delimiter)}\r\n"
    return rf'(?:"[^"]*+(?:""[^"]*+)*+(?:"|\z)[^{end}]*+|[^"{end}][^{end}]*+|)'


# What a quoted field holds, and what follows its closing quote.
_QUOTED = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'


def records(body: Column, delimiter: str = ",") -> Column:
    """ARRAY<STRING> of the raw records of a CSV text, header first, blank lines skipped."""
    value = value_pattern(delimiter)
    # Fields with delimiters between them, on a line that isn't blank.
    return F.regexp_extract_all(body, F.lit(rf"(?=[^\r\n]){value}(?:{re.escape(delimiter)}{value})*+"), 0)


def raw_fields(record: Column, delimiter: str = ",") -> Column:
    """ARRAY<STRING> of a record's raw fields (quotes still on); a trailing delimiter adds an empty field."""
    each = f"{re.escape(delimiter)}({value_pattern(delimiter)})"
    return F.regexp_extract_all(F.concat(F.lit(delimiter), record), F.lit(each), 1)


def left_open(line: Column, delimiter: str = ",") -> Column:
    """Whether a quoted field is still open at the end of a line that begins outside of one."""
    end = rf"{re.escape(delimiter)}\r"
    closed = rf'(?:"[^"]*+(?:""[^"]*+)*+"[^{end}]*+|[^"{end}][^{end}]*+|)'
    return ~line.rlike(rf"\A{closed}(?:[{end}]{closed})*+\z")


def unquote(raw: Column) -> Column:
    """A raw field's value: quotes removed, doubled quotes read as one, text after the closing quote kept; empty gives NULL."""
    inner = F.regexp_replace(F.regexp_extract(raw, _QUOTED, 1), '""', '"')
    value = F.when(raw.startswith('"'), F.concat(inner, F.regexp_extract(raw, _QUOTED, 2))).otherwise(raw)
    return F.when(value != "", value)


def fields(record: Column) -> Column:
    """ARRAY<STRING> of a record's values (NULL for empty fields)."""
    return F.transform(raw_fields(record), unquote)


def first_line(body: Column) -> Column:
    """The text's first line without its line end."""
    return F.regexp_extract(body, r"^([^\r\n]*)", 1)


def field_by_name(header: Column, values: Column, name: str) -> Column:
    """The value under header column ``name``; NULL when the header lacks it or the record is short."""
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.get(values, (pos - 1).cast("int")))
