"""Point-in-time backtesting of the value screen, without look-ahead bias."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    last_day,
    lead,
    lit,
    max_by,
    row_number,
    size,
    struct,
    when,
)

from valuesieve.columns import PERIOD_KEY, YEARLY
from valuesieve.functions.conversion import to_utc_date
from valuesieve.functions.fiscal import month_index
from valuesieve.operators.daily import screen_days
from valuesieve.operators.periods import latest_per_key
from valuesieve.operators.prices import traded_days
from valuesieve.operators.screening import latest, screen_years
from valuesieve.workspace import materialize, task_count_for_rows


def passing_as_known(period_history: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Return the symbols passing on each ``as_of_date``, using rows loaded by the end of that day.

    Later restatements and late-arriving periods are excluded, matching what a user saw on that day.
    Each (symbol, date) pair is screened independently, as if it were a separate company.
    """
    visible_dates = F.filter(
        lit(sorted(dates)), lambda date: date >= to_utc_date(col("loaded_at"))
    )
    # Only a period's last version between two dates is visible, so deduplicate before exploding.
    years = period_history.filter(col("frequency") == YEARLY).withColumn(
        "since", size(visible_dates)
    )
    deduplicated = latest_per_key(years, (*PERIOD_KEY, "since")).repartition("symbol")
    # Explode after that shuffle, then keep only each snapshot's latest year and its base year.
    as_of_years = latest_per_key(
        deduplicated.withColumn("as_of_date", explode(visible_dates)),
        (*PERIOD_KEY, "as_of_date"),
    )
    recency_window = Window.partitionBy("symbol", "as_of_date").orderBy(
        desc("period_end")
    )
    snapshots = (
        as_of_years.withColumn("age", row_number().over(recency_window))
        .filter(col("age") <= 2)
        .withColumn("symbol", struct("as_of_date", "symbol"))
        .drop("as_of_date", "since", "age")
    )
    passing = latest(screen_years(snapshots)).filter("passes")
    return passing.select("symbol.*", *passing.drop("symbol").columns)


def compute_monthly_returns(
    years: DataFrame, quotes: DataFrame, delisting_return: float = 0.0
) -> DataFrame:
    """Compute each month's mean return for stocks that passed the screen at the prior month end.

    Holdings are fixed at selection. A holding with no price in the month is ``halted`` if it trades
    again, and is sold at its next month-end close; otherwise it is ``delisted`` and earns
    ``delisting_return``. The market benchmark is every stock with an annual filing at selection.
    """
    month = month_index(col("price_date"))
    by_month = traded_days(quotes).groupBy("symbol", month.alias("month"))
    close_aggs = F.max("price_date").alias("price_date"), max_by(
        "price", "price_date"
    ).alias("price")
    closes = materialize(by_month.agg(*close_aggs))
    last_month = closes.agg(F.max("month")).first()[0]

    symbol_window = Window.partitionBy("symbol").orderBy("price_date")
    forward_return = coalesce(
        lead("price").over(symbol_window) / col("price") - 1, lit(delisting_return)
    )
    passes = col("passes")
    months_held = col("months_held")
    return (
        screen_days(
            years,
            closes.drop("month"),
            task_count_for_rows(closes.sparkSession, closes.count()),
        )
        .withColumns(
            {
                "gain": forward_return,
                "months_held": lead(month).over(symbol_window) - month,
            }
        )
        .filter(month < last_month)
        .groupBy(date_add(last_day("price_date"), 1).alias("month_start"))
        .agg(
            count_if(passes).alias("holdings"),
            count_if(passes & (months_held > 1)).alias("halted"),
            count_if(passes & months_held.isNull()).alias("delisted"),
            avg(when(passes, col("gain"))).alias("screen_return"),
            count("*").alias("market_stocks"),
            avg("gain").alias("market_return"),
        )
    )
