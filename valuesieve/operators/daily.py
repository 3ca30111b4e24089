"""Daily valuations and screen results based on each day's share price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    desc,
    lead,
    max_by,
    median,
    min_by,
    when,
    year,
)

from valuesieve.columns import DAY_KEY, YEARLY
from valuesieve.distributed.ranking import exact_medians
from valuesieve.distributed.time_joins import asof_join
from valuesieve.functions import ratios
from valuesieve.functions.criteria import VALUE_SCREEN, meets_criteria
from valuesieve.operators.prices import (
    MAX_PRICE_AGE_DAYS,
    traded_days,
    with_filing_prices,
)
from valuesieve.workspace import materialize, task_count_for_rows

PRICE_METRICS = ("market_cap", "pe", "pb", "dividend_yield")
PRICE_METRIC_INPUTS = ("eps", "dividends_paid", ratios.SHARES, ratios.EQUITY)
HOLDING_DAYS = 365


def filter_valid_filings(periods: DataFrame) -> DataFrame:
    """Keep periods whose filing date is on or after the period end."""
    return periods.filter(col("filing_date") >= col("period_end"))


def with_price_metrics(df: DataFrame) -> DataFrame:
    """Add the valuation metrics that depend on ``price``."""
    formulas = ratios.valuation_ratios()
    return df.withColumns({name: formulas[name] for name in PRICE_METRICS})


def compute_daily_valuations(
    periods: DataFrame,
    daily_prices: DataFrame,
    extra_columns: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Compute valuations from each day's ``price`` and the latest fiscal year filed as of that day.

    A late filing for an older year never supersedes a newer year. ``extra_columns`` lists additional
    fiscal year columns to include. ``tasks`` is the number of tasks to distribute symbols across.
    """
    annual_periods = filter_valid_filings(periods.filter(col("frequency") == YEARLY))
    daily_prices = asof_join(
        daily_prices,
        annual_periods.select(
            "symbol", "period_end", "filing_date", *PRICE_METRIC_INPUTS, *extra_columns
        ),
        left_on="price_date",
        right_on="filing_date",
        prefer_latest="period_end",
        tasks=tasks,
    )
    return with_price_metrics(daily_prices.filter(col("period_end").isNotNull()))


def compute_valuation_bands(periods: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Return each symbol's latest P/E and P/B, and the min, median and max of their positive values.

    Days are valued as in ``compute_daily_valuations``. Every step is keyed by symbol only, so
    identically bucketed inputs need no shuffle. Each day joins only to its own symbol's years.
    """
    latest_first_window = Window.partitionBy("symbol").orderBy(desc("period_end"))
    superseded_on = F.min("filing_date").over(
        latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    annual_periods = filter_valid_filings(
        periods.filter(col("frequency") == YEARLY)
    ).select(
        "symbol",
        "filing_date",
        superseded_on.alias("displaced_on"),
        *PRICE_METRIC_INPUTS,
    )
    price_date = col("price_date")
    is_effective = (price_date >= col("filing_date")) & ~(
        price_date >= col("displaced_on")
    ).eqNullSafe(True)
    valuations = with_price_metrics(
        daily_prices.filter("price > 0")
        .join(annual_periods, "symbol")
        .filter(is_effective)
    )
    agg_exprs = [count("*").alias("valued_days"), F.max(price_date).alias("price_date")]
    for metric in ("pe", "pb"):
        positive_value = when(col(metric) > 0, col(metric))
        agg_exprs += [
            max_by(metric, price_date).alias(metric),
            F.min(positive_value).alias(f"low_{metric}"),
            median(positive_value).alias(f"median_{metric}"),
            F.max(positive_value).alias(f"high_{metric}"),
        ]
    return valuations.groupBy("symbol").agg(*agg_exprs)


def screen_days(
    annual_periods: DataFrame, daily_prices: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Flag whether each day with a filed fiscal year ``passes`` the value screen at that day's price."""
    price_rules = [
        rule for rule in VALUE_SCREEN if rule.metric in (*PRICE_METRICS, "peg")
    ]
    annual_rules = [rule for rule in VALUE_SCREEN if rule not in price_rules]
    passes = col("year_ok") & meets_criteria(price_rules)
    annual_periods = annual_periods.withColumn("year_ok", meets_criteria(annual_rules))
    return (
        compute_daily_valuations(
            annual_periods, daily_prices, ["year_ok", "eps_growth"], tasks
        )
        .withColumn("peg", ratios.peg("pe", "eps_growth"))
        .select("symbol", "price_date", "price", passes.alias("passes"))
    )


def find_daily_streaks(annual_periods: DataFrame, quotes: DataFrame) -> DataFrame:
    """Find each symbol's streaks of consecutive trading days that pass the value screen."""
    date_window = Window.partitionBy("symbol").orderBy("price_date")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    num_partitions = task_count_for_rows(quotes.sparkSession, quotes.count())
    return (
        screen_days(
            annual_periods,
            traded_days(quotes.repartition(num_partitions, *DAY_KEY)),
            num_partitions,
        )
        .withColumns(
            {
                "failures": count_if(~col("passes")).over(cumulative_window),
                "is_last": lead("price_date").over(date_window).isNull(),
            }
        )
        .filter("passes")
        .groupBy("symbol", "failures")
        .agg(
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
            count("*").alias("day_count"),
            min_by("price", "price_date").alias("first_price"),
            max_by("price", "price_date").alias("last_price"),
            bool_or("is_last").alias("ongoing"),
        )
        .drop("failures")
    )


def compute_forward_returns(annual_periods: DataFrame, quotes: DataFrame) -> DataFrame:
    """Aggregate one-year returns from just after each filing, by filing year and screen result."""
    price_lookups = {
        "entry_price": (1, MAX_PRICE_AGE_DAYS),
        "exit_price": (HOLDING_DAYS, HOLDING_DAYS - MAX_PRICE_AGE_DAYS),
    }
    filings = filter_valid_filings(annual_periods).select(
        "symbol", "period_end", "filing_date", "passes"
    )
    returns = materialize(
        with_filing_prices(filings, quotes, price_lookups).select(
            year("filing_date").alias("filing_year"),
            "passes",
            (col("exit_price") / col("entry_price")).alias("factor"),
        )
    )
    group_keys = ["filing_year", "passes"]
    totals = returns.groupBy(*group_keys).agg(
        count("*").alias("period_count"),
        count("factor").alias("measured_count"),
        count_if(col("factor") > 1).alias("gainer_count"),
        avg("factor").alias("mean_factor"),
    )
    medians = exact_medians(returns, group_keys, "factor").withColumnRenamed(
        "median", "median_factor"
    )
    return totals.join(medians, group_keys, "left")


def compute_filing_reactions(quarters: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the price change around each filing date, with the quarter's ``eps_growth``."""
    price_lookups = {
        "price_before": (-1, -MAX_PRICE_AGE_DAYS),
        "price_after": (1, MAX_PRICE_AGE_DAYS),
    }
    filings = filter_valid_filings(quarters).select(
        "symbol", "period_end", "filing_date", "eps_growth"
    )
    return with_filing_prices(filings, quotes, price_lookups).select(
        "symbol",
        "period_end",
        "filing_date",
        *price_lookups,
        ratios.growth("price_after", "price_before").alias("price_change"),
        "eps_growth",
    )
