"""Stock screens over the stored fundamentals.

Pass ``store`` to screen a table written by a refresh or repricing job instead of the input
table.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from valuesieve.functions.criteria import (
    SCREEN_METRICS,
    TRAILING_VALUE_SCREEN,
    VALUE_SCREEN,
    Criterion,
    meets_criteria,
)
from valuesieve.operators import backtest, daily, saved_screens, screening
from valuesieve.plans._inputs import read_periods, read_years
from valuesieve.sources.outputs import Outputs
from valuesieve.sources.tables import read_table

FIRST_AS_OF_DATE = dt.date(2019, 3, 31)
LAST_AS_OF_DATE = dt.date(2024, 6, 30)


def _quarter_ends(first_date: dt.date, last_date: dt.date) -> list[dt.date]:
    quarter_ends = (
        dt.date(year, month, calendar.monthrange(year, month)[1])
        for year in range(first_date.year, last_date.year + 1)
        for month in (3, 6, 9, 12)
    )
    if dates := [date for date in quarter_ends if first_date <= date <= last_date]:
        return dates
    raise ValueError(f"No calendar quarter ends from {first_date} through {last_date}.")


def screen_flags(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the nine screen metrics and a flag per value criterion for each company and year."""
    flags = (criterion.flag for criterion in VALUE_SCREEN)
    columns = (
        "symbol",
        "period_end",
        *SCREEN_METRICS,
        *flags,
        "criteria_met",
        "passes",
    )
    return read_years(spark, data_dir, store).select(*columns)


def screen_by(
    spark: SparkSession,
    data_dir: str,
    criteria: Sequence[Criterion],
    match: str = "all",
    store: str | None = None,
) -> DataFrame:
    """Find the symbols whose latest year meets all, or any, of the given criteria.

    A criterion may reference any stored figure or derived metric. Unused metrics are not computed.
    """
    latest_years = screening.latest(read_years(spark, data_dir, store))
    metrics = dict.fromkeys(criterion.metric for criterion in criteria)
    valid_metrics = [name for name, dtype in latest_years.dtypes if dtype == "double"]
    if unknown_metrics := [metric for metric in metrics if metric not in valid_metrics]:
        raise ValueError(
            f"Unknown metrics {unknown_metrics}; use any of {valid_metrics}."
        )
    return latest_years.filter(meets_criteria(criteria, match)).select(
        "symbol", "period_end", *metrics
    )


def screen_selected(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Run every user's saved screen against each symbol's latest year.

    Invalid screens are written to the ``invalid_screens`` table with the rejection reason.
    """
    screens = read_table(spark, data_dir, "saved_screens")
    Outputs(spark, out_dir).publish(
        "invalid_screens", saved_screens.invalid_screens(screens)
    )
    return saved_screens.run_screens(
        screens, screening.latest(read_years(spark, data_dir, store))
    )


def screen_as_of(
    spark: SparkSession,
    data_dir: str,
    first_date: dt.date = FIRST_AS_OF_DATE,
    last_date: dt.date = LAST_AS_OF_DATE,
) -> DataFrame:
    """Find the symbols whose latest year passed the strict value screen as of each quarter end."""
    dates = _quarter_ends(first_date, last_date)
    passing = screening.passing_as_of(read_years(spark, data_dir), dates)
    return passing.select("as_of_date", "symbol", "period_end", *SCREEN_METRICS)


def screen_point_in_time(
    spark: SparkSession,
    data_dir: str,
    first_date: dt.date = FIRST_AS_OF_DATE,
    last_date: dt.date = LAST_AS_OF_DATE,
) -> DataFrame:
    """Return point-in-time screen results for each quarter end, ignoring later restatements."""
    stored = read_table(spark, data_dir, "stored_periods")
    passing = backtest.passing_as_known(stored, _quarter_ends(first_date, last_date))
    return passing.select(
        "as_of_date", "symbol", "period_end", "row_id", *SCREEN_METRICS
    )


def screen_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies that pass each criterion per year, individually and cumulatively."""
    return screening.compute_funnel(read_years(spark, data_dir))


def screen_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stocks whose latest year fails exactly one value criterion, and report which."""
    return screening.find_near_misses(screening.latest(read_years(spark, data_dir)))


def screen_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's streaks of consecutive years passing the value screen."""
    return screening.find_yearly_streaks(read_years(spark, data_dir))


def screen_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the passing stocks for each combination of P/E, P/B and return on equity thresholds."""
    return screening.sweep_thresholds(read_years(spark, data_dir))


def screen_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare one-year forward returns from the filing date for passing and failing stocks."""
    quotes = read_table(spark, data_dir, "daily_prices")
    return daily.compute_forward_returns(read_years(spark, data_dir), quotes)


def screen_portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly returns of an equal-weighted portfolio of passing stocks with the market."""
    quotes = read_table(spark, data_dir, "daily_prices")
    return backtest.compute_monthly_returns(read_years(spark, data_dir), quotes)


def daily_screen_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive trading days on which each stock passed at that day's price."""
    quotes = read_table(spark, data_dir, "daily_prices")
    return daily.find_daily_streaks(read_years(spark, data_dir), quotes)


def screen_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the value screen every quarter, on textbook ratios and trailing-twelve-month earnings."""
    passing = screening.trailing_year_screen(read_periods(spark, data_dir))
    metrics = (criterion.metric for criterion in TRAILING_VALUE_SCREEN)
    return passing.select("symbol", "period_end", *metrics)


def watchlist_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every watchlist against the value screen and report its top-ranked stock."""
    latest_years = screening.latest(read_years(spark, data_dir))
    return screening.watchlist_scorecard(
        read_table(spark, data_dir, "watchlists"), latest_years
    )
