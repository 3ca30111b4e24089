"""Strict parsing of vendor strings. Invalid values become null without affecting other values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds, when

# Spark's casts also accept "NaN", "1d", "0x1p3" or "2020-1", so validate the format first.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_finite(value: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or infinite."""
    return when(is_finite(value), value)


def to_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, ignoring surrounding spaces; null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def to_money(text: Column, precision: int) -> Column:
    """Parse ``text`` as a decimal with scale 2, rounding half away from zero.

    Return null if ``text`` is not a number or needs more than ``precision`` digits.
    """
    magnitude = F.abs(to_number(text))
    # A zero or near-zero amount may have an exponent, such as 0E50, that no decimal type can hold.
    normalized = when(magnitude < 0.001, "0").when(magnitude.isNotNull(), text)
    return normalized.try_cast(f"decimal({precision},2)")


def to_day(text: Column) -> Column:
    """Parse ``text`` as a date in strict ``yyyy-MM-dd`` format; null if invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))
