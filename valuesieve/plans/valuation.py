"""Jobs that compute ratios, growth and price metrics for the stored periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from valuesieve.columns import DAY_KEY, PERIOD_KEY, QUARTERLY, VALUATION_RATIOS
from valuesieve.functions import ratios
from valuesieve.operators import daily, dividends, metrics, prices
from valuesieve.plans._inputs import read_periods, read_years
from valuesieve.sources.tables import read_table
from valuesieve.workspace import task_count_for_rows


def _read_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_periods(spark, data_dir).filter(col("frequency") == QUARTERLY)


def valuation_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market cap and the valuation, return, dividend, debt and liquidity ratios."""
    periods = read_periods(spark, data_dir).withColumns(ratios.valuation_ratios())
    return periods.select(*PERIOD_KEY, *VALUATION_RATIOS)


def eps_growth_peg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-on-year EPS growth and PEG per quarter and year, forward-filling missing EPS."""
    periods = metrics.with_metrics(read_periods(spark, data_dir))
    return periods.select(
        *PERIOD_KEY, "eps", "padded_eps", "base_eps", "eps_growth", "pe", "peg"
    )


def eps_growth_ttm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing-twelve-month EPS, EPS growth and P/E for each quarter."""
    quarters = metrics.with_trailing_year(_read_quarters(spark, data_dir))
    ttm_columns = ("ttm_eps", "prior_ttm_eps", "ttm_growth", "ttm_pe")
    return quarters.select("symbol", "period_end", *ttm_columns)


def computed_eps_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return EPS derived from net income and shares, along with its growth and the reported EPS."""
    periods = metrics.with_computed_eps(read_periods(spark, data_dir))
    reported_eps = col("eps").alias("reported_eps")
    return periods.select(
        *PERIOD_KEY, reported_eps, "computed_eps", "base_eps", "growth"
    )


def book_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, tangible and common book value, and each balance sheet's discrepancy."""
    columns = ratios.book_values()
    return (
        read_periods(spark, data_dir).withColumns(columns).select(*PERIOD_KEY, *columns)
    )


def documented_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the textbook forms of return on equity, debt/equity, yield, growth and PEG."""
    periods = metrics.with_textbook_metrics(read_periods(spark, data_dir))
    return periods.select(
        *PERIOD_KEY, *ratios.textbook_ratios(), "eps_growth_percent", "peg_ttm"
    )


def dividend_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each company's dividend payment and growth streaks and its latest dividend cut."""
    return dividends.dividend_record(read_years(spark, data_dir))


def daily_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's valuation per trading day from the latest annual filing at that date."""
    quotes = read_table(spark, data_dir, "daily_prices")
    num_partitions = task_count_for_rows(spark, quotes.count())
    trading_days = prices.traded_days(quotes.repartition(num_partitions, *DAY_KEY))
    valuations = daily.compute_daily_valuations(
        read_periods(spark, data_dir), trading_days, tasks=num_partitions
    )
    return valuations.select(*DAY_KEY, "period_end", "price", *daily.PRICE_METRICS)


def period_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's price statistics for every reported quarter and year."""
    quotes = read_table(spark, data_dir, "daily_prices")
    return prices.compute_period_price_stats(read_periods(spark, data_dir), quotes)


def filing_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price change around each quarterly filing, along with its EPS growth."""
    quarters = metrics.with_metrics(_read_quarters(spark, data_dir))
    return daily.compute_filing_reactions(
        quarters, read_table(spark, data_dir, "daily_prices")
    )
