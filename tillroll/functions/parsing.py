"""Strict parsers for invoice line fields. Invalid values become null.

Spark's built-in casts are too permissive (``1d``, ``NaN``, a date without a time), so each cast
is guarded by a regex.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    replace,
    substring,
    substring_index,
    when,
)

# Java matches an enumerated character class about ten times faster than one with ranges.
_NUMERIC_CHARS_PATTERN = r"\A[0123456789.eE+\- \t\n\x0B\f\r]*\z"
_MAX_BIGINT = 2**63 - 1

# Supported timestamp formats: M/d/yyyy H:mm and yyyy-MM-dd HH:mm:ss.
_MONTH_FIRST_TIME_PATTERN = r"\d\d?+/\d\d?+/(?!0000)\d\d\d\d \d\d?+:\d\d"
_ISO_TIME_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"


def is_number(text: Column) -> Column:
    """Check whether the text is a finite decimal number, ignoring surrounding whitespace."""
    return text.rlike(_NUMERIC_CHARS_PATTERN) & (
        F.abs(text.try_cast("double")) < math.inf
    )


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double."""
    return when(is_number(text), text.try_cast("double"))


def parse_int(text: Column) -> Column:
    """Parse a number such as ``6.0`` or ``1E+02``, truncating toward zero; null on int overflow."""
    return _truncate_to_integer(text, "int")


def parse_bigint(text: Column) -> Column:
    """Parse a decimal number, truncating toward zero; null on bigint overflow."""
    # The cast clamps the double 2**63 instead of rejecting it; no other double gives this value.
    return nullif(_truncate_to_integer(text, "bigint"), lit(_MAX_BIGINT))


def parse_iso_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``."""
    return when(text.rlike(rf"\A{_ISO_TIME_PATTERN}\z"), text.try_cast("timestamp_ntz"))


def parse_time(text: Column) -> Column:
    """Strictly parse ``M/d/yyyy H:mm`` or ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``."""
    return to_year_first(text).try_cast("timestamp_ntz")


def to_year_first(text: Column) -> Column:
    """Normalize a timestamp string to start with ``yyyy-MM``, validating only its format."""
    year_and_time = substring_index(text, "/", -1)
    normalized = concat(
        substring(year_and_time, 1, 4),
        when(substring(text, 2, 1) == "/", "-0").otherwise("-"),
        replace(substring_index(text, "/", 2), lit("/"), lit("-")),
        substring(year_and_time, 5, 6),
    )
    is_valid_format = text.rlike(
        rf"\A(?:{_MONTH_FIRST_TIME_PATTERN}|{_ISO_TIME_PATTERN})\z"
    )
    return when(is_valid_format, when(text.contains("/"), normalized).otherwise(text))


def _truncate_to_integer(text: Column, integer_type: str) -> Column:
    return when(
        text.rlike(_NUMERIC_CHARS_PATTERN),
        text.try_cast("double").try_cast(integer_type),
    )


# Parsers for the raw columns that need type conversion.
PARSERS = {
    "unit_price": parse_number,
    "quantity": parse_int,
    "invoice_date": parse_time,
    "customer_id": parse_bigint,
}
