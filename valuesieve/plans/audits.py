"""Audit jobs that report dropped, skipped and conflicting data in the builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuesieve.operators import (
    downloads,
    freshness,
    line_items,
    matrix,
    prices,
    statements,
    universe,
)
from valuesieve.operators.matrix import LAST_FISCAL_YEAR
from valuesieve.plans._inputs import read_periods
from valuesieve.plans.statements import join_statements
from valuesieve.sources.tables import (
    DOCUMENT_SUFFIX,
    read_documents,
    read_table,
    select_symbol_files,
)


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing, document, price and stored period coverage for every known symbol."""
    return universe.compute_symbol_coverage(
        read_table(spark, data_dir, "tickers"),
        select_symbol_files(
            read_table(spark, data_dir, "document_files"), DOCUMENT_SUFFIX
        ),
        read_table(spark, data_dir, "daily_prices"),
        read_periods(spark, data_dir),
    )


def audit_dropped_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every reported period dropped by the statement join, with the reason."""
    return statements.find_dropped_periods(read_documents(spark, data_dir))


def audit_off_calendar_reports(
    spark: SparkSession, data_dir: str, last_year: int = LAST_FISCAL_YEAR
) -> DataFrame:
    """List the reports excluded from the line-item matrix for not matching the fiscal calendar."""
    return matrix.off_calendar_reports(read_documents(spark, data_dir), last_year)


def reconcile_quarters_to_year(
    spark: SparkSession,
    data_dir: str,
    last_year: int = LAST_FISCAL_YEAR,
    tolerance: float = 1.0,
) -> DataFrame:
    """Find the line items whose quarterly figures do not add up to the annual report."""
    item_matrix = matrix.line_item_matrix(read_documents(spark, data_dir), last_year)
    return matrix.unreconciled_items(item_matrix, tolerance)


def audit_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price history gaps that exceed the price lookback and count the affected periods."""
    quotes = read_table(spark, data_dir, "daily_prices")
    return prices.find_price_gaps(quotes, read_periods(spark, data_dir))


def audit_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days with conflicting closes and report their price range."""
    return prices.find_price_conflicts(read_table(spark, data_dir, "daily_prices"))


def detect_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reported figures that differ between a landed document and its latest download."""
    responses = read_table(spark, data_dir, "document_responses")
    return line_items.restatements(read_documents(spark, data_dir), responses)


def audit_store_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List document data not reflected in the store because appends skip already stored symbols."""
    return freshness.detect_store_drift(
        read_periods(spark, data_dir), join_statements(spark, data_dir)
    )


def audit_failed_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symbols whose latest download failed, and when the failures began."""
    logs = (
        read_table(spark, data_dir, log)
        for log in ("document_responses", "price_responses")
    )
    return downloads.summarise_failing_downloads(downloads.union_call_logs(*logs))
