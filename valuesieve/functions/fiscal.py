"""Fiscal calendar arithmetic. A fiscal year is named after the calendar year it ends in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    concat,
    last_day,
    lit,
    lower,
    make_date,
    pmod,
    when,
    year,
)

# Fiscal year-end month names as they appear in source documents.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
QUARTERS = (1, 2, 3, 4)
YEARLY_LABEL = "Yearly"


def month_number(name: Column, *, any_case: bool = False) -> Column:
    """Convert a full English month name to its number (1 to 12); null if unrecognized."""
    names = [month.lower() if any_case else month for month in MONTH_NAMES]
    position = array_position(lit(names), lower(name) if any_case else name)
    return when(position > 0, position.cast("int"))


def month_index(day: Column) -> Column:
    """Return a sequential month index for computing date differences in months."""
    return year(day) * 12 + F.month(day)


def fiscal_quarter(day: Column, year_end_month: Column) -> Column:
    """Return the fiscal quarter (``Q1`` to ``Q4``) ending in the month of ``day``, or null."""
    fiscal_month = pmod(F.month(day) - year_end_month - 1, 12) + 1
    quarter = (fiscal_month / 3).cast("int").cast("string")
    return when(fiscal_month % 3 == 0, concat(lit("Q"), quarter))


def quarter_end(fiscal_year: Column, year_end_month: Column, quarter: int) -> Column:
    """Return the last day of a fiscal quarter."""
    closing_month = make_date(fiscal_year, year_end_month, lit(1))
    return last_day(add_months(closing_month, 3 * (quarter - 4)))
