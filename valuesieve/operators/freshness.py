"""Freshness and drift checks for landed documents and stored periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    col,
    concat_ws,
    date_add,
    datediff,
    greatest,
    last_day,
    lit,
    median,
    struct,
    when,
)

from valuesieve.columns import AMOUNTS, PERIOD_KEY, QUARTERLY
from valuesieve.distributed.ranking import with_rank
from valuesieve.functions.conversion import to_utc_date
from valuesieve.functions.fiscal import month_index

# Fallback for the days from quarter end to filing, used if the store has no usable filing dates.
DEFAULT_FILING_DELAY = 45


def refresh_plan(
    periods: DataFrame, fetches: DataFrame, today: dt.date, max_calls: int
) -> DataFrame:
    """Return the symbols expected to have filed a quarter since they were last fetched.

    That quarter is the first after the stored ones whose filing was expected after the last fetch.
    The expected filing delay is the company's median, falling back to the market median.
    ``fetches`` has one ``fetched_at`` per download of a ``symbol``. Symbols are ranked most overdue
    first and limited to ``max_calls``.
    """
    delay_days = datediff("filing_date", "period_end")
    median_delay = ceil(
        median(when((col("frequency") == QUARTERLY) & (delay_days >= 0), delay_days))
    )
    market_delay = periods.agg(
        coalesce(median_delay, lit(DEFAULT_FILING_DELAY))
    ).first()[0]
    companies = periods.groupBy("symbol").agg(
        F.max("period_end").alias("newest"),
        coalesce(median_delay, lit(market_delay)).cast("int").alias("delay"),
    )
    last_fetches = fetches.groupBy("symbol").agg(
        to_utc_date(F.max("fetched_at")).alias("last_fetched_on")
    )

    earliest_unfetched_end = date_add("last_fetched_on", 1 - col("delay"))
    quarter_offset = ceil(
        (month_index(earliest_unfetched_end) - month_index(col("newest"))) / 3
    )
    next_period_end = last_day(
        add_months("newest", 3 * greatest(quarter_offset, lit(1)).cast("int"))
    )
    expected_filings = companies.join(last_fetches, "symbol", "left").select(
        "symbol",
        next_period_end.alias("period_end"),
        date_add(next_period_end, "delay").alias("expected_on"),
        "last_fetched_on",
    )
    due_filings = expected_filings.filter(col("expected_on") <= today)
    ranked_calls = with_rank(
        due_filings, "call_no", struct("expected_on", "symbol"), spread_by="symbol"
    )
    return ranked_calls.filter(col("call_no") <= max_calls)


def detect_store_drift(periods: DataFrame, reported: DataFrame) -> DataFrame:
    """Return the ``reported`` periods of stored symbols that are missing from or differ in the store."""
    value_columns = ("filing_date", "currency_symbol", "eps", *AMOUNTS)
    stored = periods.select(*PERIOD_KEY, struct(*value_columns).alias("held"))
    changed_columns = (
        when(~col(name).eqNullSafe(col(f"held.{name}")), name) for name in value_columns
    )
    is_stored = col("held").isNotNull()
    return (
        reported.join(periods.select("symbol").distinct(), "symbol")
        .join(stored, list(PERIOD_KEY), "left")
        .select(
            *PERIOD_KEY,
            when(is_stored, "changed").otherwise("not_stored").alias("drift"),
            when(is_stored, concat_ws(",", *changed_columns)).alias("changed_columns"),
        )
        .filter(~col("changed_columns").eqNullSafe(""))
    )
