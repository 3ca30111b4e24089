"""Aggregate raw quotes into daily share prices and join them to periods and filings.

Quotes are the largest and most skewed input. Every operator here aggregates them first, which
reduces a hot symbol's rows before they are shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    trunc,
    when,
)

from valuesieve.columns import DAY_KEY, PERIOD_KEY, QUARTERLY
from valuesieve.distributed.ranking import order_statistics, count_values
from valuesieve.distributed.skew import ROWS_PER_TASK, find_hot_keys, with_salt
from valuesieve.distributed.symbol_filters import SymbolFilter
from valuesieve.distributed.time_joins import asof_join, span_join
from valuesieve.functions.conversion import finite_or_null, is_finite
from valuesieve.workspace import materialize, task_count_for_rows

# Maximum number of calendar days between a price's date and the date it is used for.
MAX_PRICE_AGE_DAYS = 10

_SKETCH_BITS = 14
# A period with its amounts and ratios takes about as much memory as this many quotes.
_PERIOD_WEIGHT = 10


def day_prices(quotes: DataFrame, *also: Column) -> DataFrame:
    """Return the highest finite close per symbol and date as ``price``, or null if there is none.

    ``also`` holds additional aggregates over each day's quotes. Quotes without a date are dropped.
    """
    price = F.max(finite_or_null(col("adjusted_close"))).alias("price")
    return (
        quotes.filter(col("price_date").isNotNull()).groupBy(*DAY_KEY).agg(price, *also)
    )


def filter_traded_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a non-null date and a finite, positive close."""
    close = col("adjusted_close")
    return quotes.filter(col("price_date").isNotNull() & (close > 0) & is_finite(close))


def traded_days(quotes: DataFrame) -> DataFrame:
    """Return the positive daily prices."""
    return day_prices(filter_traded_quotes(quotes))


def estimate_task_count(periods: DataFrame, quote_count: int = 0) -> int:
    """Estimate the tasks needed for ``periods`` and ``quote_count`` quotes. Triggers a count."""
    return task_count_for_rows(
        periods.sparkSession, _PERIOD_WEIGHT * periods.count() + quote_count
    )


def _count_quotes(quotes: DataFrame, only: SymbolFilter | None) -> int:
    if only is None:
        return quotes.count()
    counts = only.aggregated(quotes, lambda df: df.groupBy("symbol").count())
    return counts.agg(F.sum("count")).first()[0] or 0


def with_period_price(
    periods: DataFrame,
    quotes: DataFrame,
    max_age_days: int = MAX_PRICE_AGE_DAYS,
    *,
    only: SymbolFilter | None = None,
) -> DataFrame:
    """Add ``price_date`` and ``price`` from the latest quote date on or before ``period_end``.

    If that date has no finite close, the price is null, with no fallback to earlier dates. Both
    inputs are counted first to bound the rows per task, so they should be scans or materialized.
    ``only`` skips the quotes of other symbols.
    """
    num_tasks = estimate_task_count(periods, _count_quotes(quotes, only))
    lookback = sequence(date_sub("period_end", max_age_days), col("period_end"))
    # There are few distinct period ends, and only a symbol's latest quote date up to each one can
    # match, so few quotes need to be shuffled. The broadcast has at most one row per calendar date.
    next_period_ends = (
        periods.select(explode(collect_set("period_end")).alias("period_end"))
        .select("period_end", explode(lookback).alias("price_date"))
        .groupBy("price_date")
        .agg(F.min("period_end").alias("next_end"))
    )

    def get_latest_prices(quotes: DataFrame) -> DataFrame:
        # One max per lookback day keeps this a hash aggregate, which avoids sorting the quotes.
        age = datediff("next_end", "price_date")
        highs = (
            expr(f"max(IF(age = {days}, close, NULL))")
            for days in range(max_age_days + 1)
        )
        # Repartition first so that no task holds the groups of an entire input split. Including
        # the period end in the key distributes a hot symbol across many tasks.
        return (
            quotes.join(broadcast(next_period_ends), "price_date")
            .repartition(num_tasks, "symbol", "next_end")
            .withColumns({"age": age, "close": finite_or_null(col("adjusted_close"))})
            .groupBy("symbol", "next_end")
            .agg(F.max("price_date").alias("price_date"), array(*highs).alias("highs"))
            .select("symbol", "price_date", get("highs", age).alias("price"))
        )

    prices = (
        only.aggregated(quotes, get_latest_prices)
        if only
        else get_latest_prices(quotes)
    )
    return asof_join(
        periods,
        prices,
        left_on="period_end",
        right_on="price_date",
        max_age_days=max_age_days,
        tasks=num_tasks,
    )


def compute_period_price_stats(periods: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute price statistics over the 91 or 365 days ending on each ``period_end``."""
    period_days = when(col("frequency") == QUARTERLY, 91).otherwise(365)
    spans = periods.select(
        *PERIOD_KEY,
        date_sub("period_end", period_days - 1).alias("first_day"),
        col("period_end").alias("last_day"),
    )
    return (
        span_join(spans, traded_days(quotes), on="price_date", bucket_days=256)
        .groupBy(*PERIOD_KEY)
        .agg(
            count("price").alias("priced_days"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            avg("price").alias("mean_price"),
            min_by("price", "price_date").alias("first_price"),
            max_by("price", "price_date").alias("last_price"),
        )
    )


def with_filing_prices(
    filings: DataFrame, quotes: DataFrame, offset_ranges: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Add one price column per offset range to ``filings``, whose rows must be distinct.

    Each ``(start, stop)`` range selects the first positive price from ``start`` to ``stop`` days
    after ``filing_date``, in either direction: ``(-1, -10)`` gives the last price before filing.
    """
    spans = (
        struct(
            date_add("filing_date", min(bounds)).alias("first_day"),
            date_add("filing_date", max(bounds)).alias("last_day"),
        )
        for bounds in offset_ranges.values()
    )
    offset = datediff("price_date", "filing_date")

    def first_price_in_range(start: int, stop: int) -> Column:
        in_range = offset.between(min(start, stop), max(start, stop))
        return min_by("price", when(in_range, F.abs(offset - start)))

    filing_spans = filings.select("*", inline(array(*spans)))
    return (
        span_join(filing_spans, traded_days(quotes), on="price_date", bucket_days=128)
        .groupBy(*filings.columns)
        .agg(
            *(
                first_price_in_range(*bounds).alias(name)
                for name, bounds in offset_ranges.items()
            )
        )
    )


def find_price_gaps(quotes: DataFrame, periods: DataFrame) -> DataFrame:
    """Find price history gaps that exceed the price lookback and count the affected periods."""
    quote_days = day_prices(quotes).select(
        "symbol", col("price_date").alias("day"), "price_date"
    )
    period_ends = periods.select("symbol", col("period_end").alias("day"))
    is_period = col("price_date").isNull()
    preceding_window = (
        Window.partitionBy("symbol")
        .orderBy("day", is_period)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_quote_date = F.max("price_date")
    uncovered_days = (
        datediff(next_quote_date, "last_quote_date") - MAX_PRICE_AGE_DAYS - 1
    )
    return (
        quote_days.unionByName(period_ends, allowMissingColumns=True)
        .withColumn("last_quote_date", F.max("price_date").over(preceding_window))
        .filter(datediff("day", "last_quote_date") > MAX_PRICE_AGE_DAYS)
        .groupBy("symbol", "last_quote_date")
        .agg(
            next_quote_date.alias("next_quote_date"),
            uncovered_days.alias("uncovered_days"),
            count_if(is_period).alias("periods_hit"),
        )
        .filter(col("uncovered_days") > 0)
    )


def find_price_conflicts(
    quotes: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Find the days on which a symbol has different finite closes, with their range and median."""
    valid = quotes.filter(
        col("price_date").isNotNull() & is_finite(col("adjusted_close"))
    )
    hot_days = find_hot_keys(valid, DAY_KEY, rows_per_task)
    closes = with_salt(
        count_values(valid, DAY_KEY, "adjusted_close"), hot_days, DAY_KEY, "value"
    )
    # Nearly every day has a single close, so filtering those out first leaves little to sort.
    # Hot days are always kept: they are salted across tasks, so no task sees all their closes.
    has_conflict = count("*").over(Window.partitionBy(*DAY_KEY, "salt")) > 1
    candidates = closes.withColumn("suspect", has_conflict | (col("salt") > 0)).filter(
        "suspect"
    )
    return (
        order_statistics(materialize(candidates.drop("salt", "suspect")), DAY_KEY)
        .filter(col("distinct_values") > 1)
        .toDF(
            *DAY_KEY,
            "quote_count",
            "distinct_prices",
            "low_price",
            "median_price",
            "high_price",
        )
    )


def compute_monthly_coverage(quotes: DataFrame) -> DataFrame:
    """Count quotes per month and estimate distinct symbols for the month and the trailing year.

    Each month is reduced to one HyperLogLog sketch (standard error 0.8%) during the scan; the
    trailing estimates merge twelve sketches without rescanning the quotes.
    """

    def estimate_distinct(sketch: Column) -> Column:
        # Union the sketch with itself, as an unmerged sketch's estimate depends on row order.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    months = (
        filter_traded_quotes(quotes)
        .groupBy(trunc("price_date", "month").alias("month"))
        .agg(
            count("*").alias("quotes"),
            hll_sketch_agg("symbol", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("symbols", estimate_distinct(col("sketch")))
    )
    is_same_month = col("months_later") == 0
    return (
        months.withColumn("months_later", explode(sequence(lit(0), lit(11))))
        .groupBy(add_months("month", "months_later").alias("month_start"))
        .agg(
            F.max(when(is_same_month, col("quotes"))).alias("quote_count"),
            F.max(when(is_same_month, col("symbols"))).alias("month_symbols"),
            estimate_distinct(hll_union_agg("sketch")).alias("trailing_symbols"),
        )
        .filter(col("quote_count").isNotNull())
    )


def deduplicate_price_updates(updates: DataFrame) -> DataFrame:
    """Keep one ``price`` per symbol and date: the highest close of the latest download with one.

    Rows from saved files have a null ``fetched_at`` and ``fetch_id`` and rank below any download.
    """
    latest_price = F.max(
        struct("fetched_at", "fetch_id", col("adjusted_close").alias("price"))
    )
    priced = updates.filter(col("adjusted_close").isNotNull())
    return (
        priced.groupBy(*DAY_KEY)
        .agg(latest_price.alias("best"))
        .select(*DAY_KEY, "best.*")
    )
