"""Jobs that build the fundamentals table from documents and prices.

A symbol that cannot be built never fails the run; it is written to a rejects table with a reason.
Each build also reports counts of documents read, symbols skipped and rows priced. Callers can set
``max_skipped_share`` so that an outage cannot overwrite a good table with incomplete data.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, year

from valuesieve.columns import HEADLINE_COLUMNS, YEARLY
from valuesieve.functions.criteria import SCREEN_METRICS, VALUE_SCREEN, meets_criteria
from valuesieve.operators import universe, wide
from valuesieve.operators.fundamentals import (
    BuildResult,
    BuildMetrics,
    build,
    build_from_files,
    stage_periods,
    with_skip_reason,
)
from valuesieve.operators.metrics import with_metrics
from valuesieve.operators.prices import with_period_price
from valuesieve.operators.statements import parse_periods
from valuesieve.plans.landing import restore_landing_folders, scan_documents
from valuesieve.sources.folders import read_symbol_files
from valuesieve.sources.outputs import Outputs
from valuesieve.sources.tables import (
    DOCUMENT_SUFFIX,
    PRICE_SUFFIX,
    read_documents,
    read_table,
)
from valuesieve.workspace import materialize, small_table, run_concurrently

_COUNT_COLUMNS = (
    "documents_read",
    "symbols_built",
    "symbols_skipped",
    "rows_built",
    "rows_priced",
)


def publish_build(
    outputs: Outputs,
    result: BuildResult,
    table_name: str,
    rejects_table: str,
    max_skipped_share: float | None = None,
    **layout,
) -> DataFrame:
    """Overwrite the output and rejects tables, record build metrics and return the output rows.

    If ``max_skipped_share`` is exceeded, write only the rejects and raise ``TooManyRejects``.
    """
    metrics = BuildMetrics(result)
    publish_rows = partial(
        outputs.publish, table_name, metrics.built.fundamentals, **layout
    )
    publish_rejects = partial(outputs.publish, rejects_table, metrics.built.rejects)
    if max_skipped_share is None:
        published_df, _ = run_concurrently(outputs.spark, publish_rows, publish_rejects)
    else:
        publish_rejects()
        metrics.limit_rejects(max_skipped_share)
        published_df = publish_rows()
    outputs.record(table_name, metrics.counts())
    return published_df


def prepare_for_csv(result: BuildResult) -> BuildResult:
    """Convert empty currency symbols to null, since most CSV readers cannot distinguish the two."""
    df = result.fundamentals.withColumn(
        "currency_symbol", nullif("currency_symbol", lit(""))
    )
    return replace(result, fundamentals=df)


def _export_csv(
    outputs: Outputs, result: BuildResult, table_name: str, rejects_table: str, **kwargs
) -> DataFrame:
    return publish_build(
        outputs,
        prepare_for_csv(result),
        table_name,
        rejects_table,
        **kwargs,
        file_format="csv",
    )


def build_fundamentals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_skipped_share: float | None = None,
) -> DataFrame:
    """Write the joined statements for all symbols, with prices, ratios, EPS growth and PEG."""
    result = build(
        read_documents(spark, data_dir), read_table(spark, data_dir, "daily_prices")
    )
    outputs = Outputs(spark, out_dir)
    return publish_build(
        outputs, result, "fundamentals", "build_rejects", max_skipped_share
    )


def report_build_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a full build and return the counts it collected, without a second pass over the data."""
    outputs = Outputs(spark, out_dir)
    build_fundamentals(spark, data_dir, outputs.folder)
    report = outputs.last_report()
    schema = ", ".join(f"{name} BIGINT" for name in _COUNT_COLUMNS)
    return small_table(spark, [[report[name] for name in _COUNT_COLUMNS]], schema)


def screen_value(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the value screen on common stocks from raw documents and prices; write passing years."""
    stocks = materialize(
        universe.get_common_stocks(read_table(spark, data_dir, "tickers"))
    )
    documents = read_documents(spark, data_dir, only=stocks)
    _, annual_periods = stage_periods(parse_periods(documents, [YEARLY]))
    # Symbols without quotes need no separate check, since a null price fails the screen.
    priced_df = with_period_price(
        annual_periods, read_table(spark, data_dir, "daily_prices")
    )
    passing_df = with_metrics(priced_df).filter(meets_criteria(VALUE_SCREEN))
    columns = (
        "symbol",
        "period_end",
        year("period_end").alias("fiscal_year"),
        *SCREEN_METRICS,
    )
    return Outputs(spark, out_dir).publish("value_stocks", passing_df.select(*columns))


def export_folders(
    spark: SparkSession,
    document_folder: str,
    price_folder: str,
    out_dir: str,
    max_skipped_share: float | None = None,
) -> DataFrame:
    """Build one CSV export from folders of ``<symbol>.json`` and ``<symbol>.csv`` files.

    Writes the ``fundamentals_csv`` table and returns it as read back. Any other symbol that has a
    file, even an empty or unreadable one, is written to the ``export_rejects`` table.
    """
    outputs = Outputs(spark, out_dir)
    documents, price_files = run_concurrently(
        spark,
        lambda: read_symbol_files(spark, document_folder, DOCUMENT_SUFFIX),
        lambda: read_symbol_files(spark, price_folder, PRICE_SUFFIX),
    )
    result = build_from_files(documents, price_files)
    table_names = ("fundamentals_csv", "export_rejects")
    return _export_csv(
        outputs, result, *table_names, max_skipped_share=max_skipped_share
    )


def export_fundamentals_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpack both landing folders and export their fundamentals and ratios as CSV."""
    outputs = Outputs(spark, out_dir)
    return export_folders(
        spark, *restore_landing_folders(spark, data_dir, outputs), outputs.folder
    )


def build_watchlist_fundamentals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and export fundamentals as CSV for watchlist symbols. Other symbols are not parsed."""
    outputs = Outputs(spark, out_dir)
    watchlist = materialize(
        universe.get_watchlist_symbols(read_table(spark, data_dir, "watchlists"))
    )
    result = build(
        read_documents(spark, data_dir, only=watchlist),
        read_table(spark, data_dir, "daily_prices"),
        expected_symbols=watchlist,
        few_symbols=True,
    )
    headline_df = result.fundamentals.select(*HEADLINE_COLUMNS).join(
        watchlist, "symbol"
    )
    result = replace(result, fundamentals=headline_df)
    return _export_csv(
        outputs, result, "watchlist_fundamentals_csv", "watchlist_rejects"
    )


def build_wide_fundamentals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the fundamentals as CSV with every reported line item pivoted into its own column.

    The ``wide_columns`` table maps each of these columns to its statement and line item.
    """
    outputs = Outputs(spark, out_dir)
    quotes = read_table(spark, data_dir, "daily_prices")
    result = build(read_documents(spark, data_dir), quotes, keep_reports=True)
    columns = wide.collect_item_columns(result.parsed)
    outputs.publish(
        "wide_columns", small_table(spark, columns, wide.ITEM_COLUMN_SCHEMA)
    )
    result = replace(
        result, fundamentals=wide.pivot_line_items(result.fundamentals, columns)
    )
    return _export_csv(outputs, result, "wide_fundamentals_csv", "build_rejects")


def quarantine_symbols(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the common stocks and landed symbols that a build would skip, with skip reasons."""
    stocks = universe.get_common_stocks(read_table(spark, data_dir, "tickers"))
    document_statuses = scan_documents(spark, data_dir).select("symbol", "verdict")
    priced_symbols = (
        read_table(spark, data_dir, "daily_prices").select("symbol").distinct()
    )
    rejects = (
        with_skip_reason(
            document_statuses.join(stocks, "symbol", "full"), priced_symbols
        )
        .filter(col("reason").isNotNull())
        .select(
            "symbol", "reason", col("listings").isNotNull().alias("is_common_stock")
        )
    )
    return Outputs(spark, out_dir).publish("quarantined_symbols", rejects)
