"""Dividend histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, max_by, when

from valuesieve.functions.conversion import finite_or_null
from valuesieve.functions.ratios import SHARES
from valuesieve.operators.metrics import older
from valuesieve.operators.screening import latest_per_calendar_year

# Share counts fluctuate, so a smaller relative change in dividend per share counts as unchanged.
UNCHANGED_TOLERANCE = 0.01


def dividend_record(annual_periods: DataFrame) -> DataFrame:
    """Summarise each company's dividend payment streak, increase streak and most recent cut.

    The sign of ``dividends_paid`` is ignored, as some companies report it as an outflow. A streak
    counts back from the latest year and ends at the first year that is missing or unknown.
    """
    per_share = col("per_share")
    year = col("fiscal_year")
    paid_per_share = when(
        col(SHARES) > 0, finite_or_null(F.abs("dividends_paid") / col(SHARES))
    )
    prior_per_share = when(older(year) == year - 1, older(per_share))
    is_increase = per_share > col("prior") * (1 + UNCHANGED_TOLERANCE)
    is_cut = per_share < col("prior") * (1 - UNCHANGED_TOLERANCE)
    latest_first_window = Window.partitionBy("symbol").orderBy(desc(year))

    def is_in_streak(condition: Column) -> Column:
        return (
            count_if(condition).over(latest_first_window)
            == F.max(year).over(latest_first_window) - year + 1
        )

    return (
        latest_per_calendar_year(annual_periods)
        .withColumn("per_share", paid_per_share)
        .withColumn("prior", prior_per_share)
        .withColumns(
            {
                "paying": is_in_streak(per_share > 0),
                "raising": is_in_streak(is_increase),
            }
        )
        .groupBy("symbol")
        .agg(
            F.max(year).alias("last_year"),
            max_by(per_share, year).alias("dividend_per_share"),
            count("*").alias("years_reported"),
            count_if(per_share > 0).alias("years_paid"),
            count_if("paying").alias("paying_streak"),
            count_if("raising").alias("raising_streak"),
            F.max(when(is_cut, year)).alias("last_cut_year"),
        )
    )
