"""Jobs that parse company documents into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff

from valuesieve.distributed.symbol_filters import exclude_symbols
from valuesieve.operators import earnings, line_items, matrix, statements
from valuesieve.operators.matrix import LAST_FISCAL_YEAR
from valuesieve.operators.prices import MAX_PRICE_AGE_DAYS, with_period_price
from valuesieve.sources.outputs import Outputs
from valuesieve.sources.tables import read_documents, read_table
from valuesieve.workspace import materialize


def unpivot_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all statements into one row per line item, with its raw and numeric values."""
    return line_items.line_item_rows(read_documents(spark, data_dir))


def flatten_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten quarterly and annual earnings histories into one typed table."""
    return earnings.parse_earnings_records(read_documents(spark, data_dir))


def join_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the three statements and the earnings into one typed, labelled row per period."""
    return statements.period_rows(
        statements.parse_periods(read_documents(spark, data_dir))
    )


def attach_period_price(
    spark: SparkSession, data_dir: str, max_age_days: int = MAX_PRICE_AGE_DAYS
) -> DataFrame:
    """Look up the share price as of each reported period end, along with its age in days."""
    period_ends = materialize(
        statements.extract_report_dates(read_documents(spark, data_dir))
    )
    quotes = read_table(spark, data_dir, "daily_prices")
    priced_periods = with_period_price(period_ends, quotes, max_age_days)
    return priced_periods.withColumn("days_old", datediff("period_end", "price_date"))


def fiscal_calendar(
    spark: SparkSession, data_dir: str, last_year: int | None = LAST_FISCAL_YEAR
) -> DataFrame:
    """Derive each company's four quarter ends and annual report date per fiscal year."""
    return matrix.fiscal_calendar(read_documents(spark, data_dir), last_year)


def build_line_item_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_year: int | None = LAST_FISCAL_YEAR,
) -> DataFrame:
    """Write all statements pivoted to one row per year and line item and one column per quarter.

    Documents with no derivable fiscal calendar are written to the ``matrix_rejects`` table.
    """
    outputs = Outputs(spark, out_dir)
    documents = read_documents(spark, data_dir)
    matrix_df = outputs.publish(
        "line_item_matrix", matrix.line_item_matrix(documents, last_year)
    )
    # Re-parse only the few documents that produced no rows, to get the rejection reason.
    skipped = exclude_symbols(documents, matrix_df)
    outputs.publish("matrix_rejects", matrix.documents_without_calendar(skipped))
    return matrix_df


def line_item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every line item: its coverage, invalid values and column name in a wide table."""
    return line_items.line_item_catalog(unpivot_line_items(spark, data_dir))


def line_item_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-on-year growth of every annual line item of every company."""
    return line_items.line_item_growth(read_documents(spark, data_dir))


def earnings_surprise_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each company's history of beating or missing quarterly earnings estimates."""
    return earnings.summarise_earnings_surprises(read_documents(spark, data_dir))
