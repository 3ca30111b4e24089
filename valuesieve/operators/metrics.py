"""Window metrics over a company's reporting periods.

Inputs have one row per symbol, frequency and period end, which bounds the window partition size.
All windows use the same partitioning and ordering, so they share one shuffle and one sort.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, last, lead, try_divide, when

from valuesieve.columns import QUARTERLY, YEARLY
from valuesieve.functions import ratios
from valuesieve.functions.conversion import finite_or_null
from valuesieve.functions.fiscal import month_index


def newest_first() -> WindowSpec:
    """Return a window partitioned by symbol and frequency, ordered by period end descending."""
    return Window.partitionBy("symbol", "frequency").orderBy(desc("period_end"))


def older(column: Column | str, offset: int = 1) -> Column:
    """Return ``column`` from ``offset`` periods earlier, counted in rows rather than calendar time."""
    return lead(column, offset).over(newest_first())


def newer(column: Column | str, offset: int = 1) -> Column:
    """Return ``column`` from ``offset`` periods later."""
    return lag(column, offset).over(newest_first())


def lag_one_year(column: str) -> Column:
    """Return ``column`` from one yearly row or four quarterly rows earlier."""
    return when(col("frequency") == YEARLY, older(column, 1)).otherwise(
        older(column, 4)
    )


def four_quarter_sum(column: str) -> Column:
    """Sum ``column`` over the current and previous three periods; null unless all four have a value."""
    return older(column, 3) + older(column, 2) + older(column, 1) + col(column)


def with_eps_growth(periods: DataFrame, *, fill_gaps: bool = True) -> DataFrame:
    """Add ``padded_eps``, ``base_eps``, year-on-year ``eps_growth`` and ``peg``; requires ``pe``.

    With ``fill_gaps``, a missing EPS is backfilled from the nearest newer period. Growth from a zero
    base has no finite value and is null, but its PEG is set to the limiting value, 0.
    """
    backfill_window = newest_first().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_eps = (
        last("eps", ignorenulls=True).over(backfill_window) if fill_gaps else col("eps")
    )
    is_growth_from_zero = (
        (col("base_eps") == 0) & (col("eps") != 0) & col("pe").isNotNull()
    )
    return (
        periods.withColumn("padded_eps", filled_eps)
        .withColumn("base_eps", lag_one_year("padded_eps"))
        .withColumn("eps_growth", ratios.growth("padded_eps", "base_eps"))
        .withColumn(
            "peg",
            when(is_growth_from_zero, 0.0).otherwise(ratios.peg("pe", "eps_growth")),
        )
    )


def with_metrics(periods: DataFrame) -> DataFrame:
    """Add every derived column of the fundamentals table to priced periods."""
    return with_eps_growth(periods.withColumns(ratios.valuation_ratios()))


def with_trailing_year(periods: DataFrame) -> DataFrame:
    """Add ``ttm_eps``, ``prior_ttm_eps``, ``ttm_growth`` and ``ttm_pe``; null on yearly rows.

    Missing values are not backfilled, and quarters must be consecutive, three months apart.
    """

    def has_consecutive_quarters(num_quarters: int) -> Column:
        prior_flags = (
            older("_follows", offset) for offset in range(1, num_quarters - 1)
        )
        return reduce(operator.and_, prior_flags, col("_follows"))

    month = month_index(col("period_end"))
    is_consecutive = (col("frequency") == QUARTERLY) & (month - older(month, 1) == 3)
    # Round so that offsetting quarters sum to exactly 0 instead of a near-zero base for growth.
    ttm_eps = when(has_consecutive_quarters(4), F.round(four_quarter_sum("eps"), 6))
    return (
        periods.withColumn("_follows", is_consecutive)
        .withColumn("ttm_eps", ttm_eps)
        .withColumn(
            "prior_ttm_eps", when(has_consecutive_quarters(5), older("ttm_eps", 4))
        )
        .withColumn("ttm_growth", ratios.growth("ttm_eps", "prior_ttm_eps"))
        .withColumn("ttm_pe", ratios.ratio("price", "ttm_eps"))
        .drop("_follows")
    )


def with_computed_eps(periods: DataFrame) -> DataFrame:
    """Add ``computed_eps`` from the statements, the prior-year ``base_eps`` and ``growth``."""
    return (
        periods.withColumn("computed_eps", ratios.ratio("net_income", ratios.SHARES))
        .withColumn("base_eps", lag_one_year("computed_eps"))
        .withColumn("growth", ratios.growth_or_zero("computed_eps", "base_eps"))
    )


def with_textbook_metrics(periods: DataFrame) -> DataFrame:
    """Add the textbook ratios and the trailing-year metrics to those of ``with_metrics``."""
    return with_trailing_year(with_metrics(periods)).withColumns(
        {
            **ratios.textbook_ratios(),
            "eps_growth_percent": finite_or_null(col("eps_growth") * 100),
            "peg_ttm": ratios.peg("pe", "ttm_growth"),
            "ttm_peg": ratios.peg("ttm_pe", "ttm_growth"),
            "ttm_roe": try_divide(four_quarter_sum("net_income"), ratios.EQUITY),
        }
    )
