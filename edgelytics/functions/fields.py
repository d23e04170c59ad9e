"""Column helpers for delimited text records.

Everything here returns a ``Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation and run the same way in
batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# Text a log writer uses for "no value".
NULL_MARKERS = ("-", '"-"')

# Numeric shapes accepted by the log parsers: a whole number, and a decimal
# number whose integer part is kept.
WHOLE_NUMBER = r"^-?[0-9]+$"
DECIMAL_NUMBER = r"^-?[0-9]+(\.[0-9]*)?$"

# Access-log time, e.g. [10/Mar/2026:00:00:12 -0600]; a one-digit day is allowed.
LOG_TIME_PATTERN = "d/MMM/yyyy:HH:mm:ss Z"


def strip_trailing(value: Column, sep: str = TAB) -> Column:
    """Remove every trailing separator character."""
    return F.rtrim(value, F.lit(sep))


def split_fields(value: Column, sep: str = TAB) -> Column:
    """Split a line on a separator after removing trailing separators."""
    return F.split(strip_trailing(value, sep), sep)


def field_count(value: Column, sep: str = TAB) -> Column:
    """Number of fields once trailing separators are removed.

    An empty line has one (empty) field; a line made only of separators has
    none, as with Java's ``String.split``.
    """
    trimmed = strip_trailing(value, sep)
    return (
        F.when((trimmed == "") & (value != ""), F.lit(0))
        .otherwise(F.size(F.split(trimmed, sep)))
        .cast("int")
    )


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split array, NULL when absent."""
    return F.get(fields, i)


def nullable(text: Column) -> Column:
    """The field, or NULL when it is one of the no-value markers."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def whole_number(text: Column, to: str = "bigint") -> Column:
    """Cast to an integer type when the text is a whole number, else NULL."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(to))


def integer_part(text: Column) -> Column:
    """The integer part of a decimal number as ``bigint``, else NULL."""
    return F.when(
        text.rlike(DECIMAL_NUMBER),
        F.regexp_extract(text, r"^(-?[0-9]+)", 1).try_cast("bigint"),
    )


def text_after(text: Column, marker: str) -> Column:
    """Text after the first occurrence of ``marker``; NULL when it is absent."""
    pos = F.instr(text, marker)
    return F.when(pos > 0, F.substr(text, pos + F.lit(len(marker))))


def parse_log_time(text: Column) -> Column:
    """Parse ``[d/MMM/yyyy:HH:mm:ss Z]`` with its offset into a timestamp."""
    inner = F.regexp_extract(text, r"^\[(.*)\]$", 1)
    return F.try_to_timestamp(inner, F.lit(LOG_TIME_PATTERN))
