"""Join balance sheet, cash flow, income statement and earnings records into one row per period.

All four records of a period are in the same document, so they are matched during parsing. The join
needs no shuffle, and its work per row is bounded by the size of one document. Its expressions take
thousands of JVM calls to build, so they are cached and reused across jobs and batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_sort,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    get,
    inline_outer,
    lit,
    map_entries,
    map_values,
    struct,
    transform,
    transform_values,
    when,
)

from valuesieve.columns import (
    BALANCE_SHEET,
    BALANCE_SHEET_AMOUNTS,
    CASH_FLOW,
    CASH_FLOW_AMOUNTS,
    EARNINGS_FIGURES,
    FREQUENCIES,
    INCOME_STATEMENT,
    REPORT_FIELDS,
    STATEMENT_TYPES,
    YEARLY,
)
from valuesieve.functions.conversion import to_day, to_number
from valuesieve.functions.fiscal import YEARLY_LABEL, fiscal_quarter, month_number
from valuesieve.sources.documents import (
    EARNINGS,
    ALL_LINE_ITEM_TYPES,
    OK,
    DOCUMENT_PARTS,
    parse_documents,
    build_record_schema,
    reported_fields,
    section,
    verdict,
    fiscal_year_end_month_name,
)

_RECORD_TYPES = {
    BALANCE_SHEET: build_record_schema(
        [*REPORT_FIELDS, *BALANCE_SHEET_AMOUNTS.values()]
    ),
    CASH_FLOW: build_record_schema([*REPORT_FIELDS, *CASH_FLOW_AMOUNTS.values()]),
    INCOME_STATEMENT: build_record_schema([*REPORT_FIELDS, "netIncome"]),
    EARNINGS: build_record_schema(["date", *EARNINGS_FIGURES.values()]),
}
_FIGURES_BY_SECTION = {
    CASH_FLOW: CASH_FLOW_AMOUNTS,
    BALANCE_SHEET: BALANCE_SHEET_AMOUNTS,
    EARNINGS: EARNINGS_FIGURES,
}


@cache
def _records_by_key_desc(part: str, frequency: str) -> Column:
    def compare_keys_desc(left: Column, right: Column) -> Column:
        return (left["key"] < right["key"]).cast("int") - (
            left["key"] > right["key"]
        ).cast("int")

    return array_sort(map_entries(section(part, frequency)), compare_keys_desc)["value"]


@cache
def _records_by_date(frequency: str) -> Column:
    """Build one struct per statement date, holding each part's first record for that date."""

    def first_record_for_date(part: str, date: Column) -> Column:
        position = array_position(col(f"{part}_{frequency}_dates"), date).cast("int")
        return get(f"{part}_{frequency}", position - 1).alias(part)

    report_dates = concat(
        *(f"{statement}_{frequency}_dates" for statement in STATEMENT_TYPES)
    )
    return transform(
        array_distinct(report_dates),
        lambda date: struct(
            lit(frequency).alias("frequency"),
            to_day(date).alias("period_end"),
            *(first_record_for_date(part, date) for part in DOCUMENT_PARTS),
        ),
    )


def _match_records(
    documents: DataFrame,
    frequencies: Sequence[str],
    schemas: dict[str, str],
    *extra_cols: Column,
) -> DataFrame:
    """Replace ``body`` with ``verdict``, ``year_end_month``, ``extra_cols`` and ``matches``.

    ``matches`` is null unless the verdict is ``OK``.
    """
    parsed = parse_documents(documents, schemas, frequencies).select("*", *extra_cols)
    passthrough_cols = parsed.drop("body", "document").columns
    records = {
        f"{part}_{frequency}": _records_by_key_desc(part, frequency)
        for part in DOCUMENT_PARTS
        for frequency in frequencies
    }
    dates = {
        f"{name}_dates": transform(name, lambda record: record["date"])
        for name in records
    }
    matches = F.filter(
        concat(*map(_records_by_date, frequencies)),
        lambda match: match["period_end"].isNotNull(),
    )
    return (
        parsed.select(
            *passthrough_cols,
            verdict().alias("verdict"),
            month_number(fiscal_year_end_month_name()).alias("year_end_month"),
            *(column.alias(name) for name, column in records.items()),
        )
        .withColumns(dates)
        .withColumn("matches", when(col("verdict") == OK, matches))
        .select(*passthrough_cols, "verdict", "year_end_month", "matches")
    )


def _drop_reason(match: Column) -> Column:
    """Return the reason a date's records do not form a valid period, or null if they do.

    Comparisons are null-safe and use the raw strings, so ``100`` differs from ``100.00``.
    """
    balance, cash_flow, income, earnings = (match[part] for part in DOCUMENT_PARTS)

    def field_differs(field: str, left: Column, right: Column) -> Column:
        return ~left[field].eqNullSafe(right[field])

    def has_mismatch(field: str) -> Column:
        return field_differs(field, balance, cash_flow) | field_differs(
            field, cash_flow, income
        )

    return (
        when(balance.isNull(), "no_balance_sheet")
        .when(cash_flow.isNull(), "no_cash_flow")
        .when(income.isNull(), "no_income_statement")
        .when(earnings.isNull(), "no_earnings")
        .when(has_mismatch("filing_date"), "filing_date_differs")
        .when(has_mismatch("currency_symbol"), "currency_differs")
        .when(field_differs("netIncome", cash_flow, income), "net_income_differs")
    )


def _typed_period(match: Column, extras: Sequence[str]) -> Column:
    quarter = fiscal_quarter(match["period_end"], col("year_end_month"))
    label = when(match["frequency"] == YEARLY, YEARLY_LABEL).otherwise(quarter)
    return struct(
        match["frequency"].alias("frequency"),
        match["period_end"].alias("period_end"),
        to_day(match[BALANCE_SHEET]["filing_date"]).alias("filing_date"),
        match[BALANCE_SHEET]["currency_symbol"].alias("currency_symbol"),
        label.alias("fiscal_quarter"),
        *(
            to_number(match[part][field]).alias(name)
            for part, figures in _FIGURES_BY_SECTION.items()
            for name, field in figures.items()
        ),
        *(
            transform_values(match[part], lambda _, text: to_number(text)).alias(part)
            for part in extras
        ),
    )


@cache
def _complete_periods(extras: tuple[str, ...]) -> Column:
    valid_matches = F.filter("matches", lambda match: _drop_reason(match).isNull())
    return transform(valid_matches, lambda match: _typed_period(match, extras))


def parse_periods(
    documents: DataFrame,
    frequencies: Sequence[str] = FREQUENCIES,
    *,
    keep_reports: bool = False,
) -> DataFrame:
    """Replace each ``body`` with its ``verdict`` and an array of its joined, typed ``periods``.

    This lets a single pass feed both the reject list and the table. If a section has several
    records for one date, the one with the greatest key is used. With ``keep_reports``, each period
    also holds its three reports as numeric maps named after their statements, and each document
    holds the ``reported_fields`` of all its reports, whether or not they were joined.
    """
    schemas = _RECORD_TYPES | ALL_LINE_ITEM_TYPES if keep_reports else _RECORD_TYPES
    extras = STATEMENT_TYPES if keep_reports else ()
    extra_cols = [reported_fields().alias("reported_fields")] if keep_reports else []
    return (
        _match_records(documents, frequencies, schemas, *extra_cols)
        .withColumn("periods", _complete_periods(extras))
        .drop("year_end_month", "matches")
    )


def period_rows(parsed: DataFrame) -> DataFrame:
    """Explode ``parse_periods`` output to one row per period, keeping other document columns."""
    cols = parsed.drop("verdict", "periods", "reported_fields").columns
    # A plain inline makes Spark infer a filter on the array, which would compute it twice more.
    return parsed.select(*cols, inline_outer("periods")).filter(
        col("period_end").isNotNull()
    )


def find_dropped_periods(documents: DataFrame) -> DataFrame:
    """Find the periods in valid documents that the join drops, each with its ``reason``."""
    return (
        _match_records(documents, FREQUENCIES, _RECORD_TYPES)
        .select("symbol", explode_outer("matches").alias("match"))
        .select(
            "symbol",
            "match.frequency",
            "match.period_end",
            _drop_reason(col("match")).alias("reason"),
        )
        .dropna(subset=["period_end", "reason"])
    )


def extract_report_dates(documents: DataFrame) -> DataFrame:
    """Extract the distinct ``period_end`` dates reported in each symbol's parseable document."""
    empty_array = array().cast("array<string>")
    dates = (
        coalesce(map_values(section(statement, frequency))["date"], empty_array)
        for statement in STATEMENT_TYPES
        for frequency in FREQUENCIES
    )
    return (
        parse_documents(documents)
        .select("symbol", explode(array_distinct(concat(*dates))).alias("date"))
        .select("symbol", to_day(col("date")).alias("period_end"))
        .dropna(subset="period_end")
    )
