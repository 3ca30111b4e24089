"""Apply the value screen to companies' fiscal years and analyse the results."""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    inline_outer,
    lit,
    struct,
    when,
    year,
)

from valuesieve.columns import QUARTERLY, YEARLY
from valuesieve.distributed.skew import salted_join
from valuesieve.distributed.symbol_filters import only_symbols
from valuesieve.functions.criteria import (
    COMPARISONS,
    STRICT_VALUE_SCREEN,
    TRAILING_VALUE_SCREEN,
    VALUE_SCREEN,
    Criterion,
    meets_criteria,
)
from valuesieve.operators.metrics import (
    newer,
    newest_first,
    with_metrics,
    with_textbook_metrics,
)

SWEEP_THRESHOLDS = {
    "pe": (5, 10, 15, 20, 25, 30, 35, 40),
    "pb": (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4),
    "roe": (0, 0.05, 0.1, 0.15, 0.2),
}


def with_screen_flags(
    df: DataFrame, criteria: Sequence[Criterion] = VALUE_SCREEN
) -> DataFrame:
    """Add a flag for each criterion (one per metric), plus ``criteria_met`` and ``passes``."""
    met_count = reduce(
        operator.add, (col(criterion.flag).cast("int") for criterion in criteria)
    )
    flagged = df.withColumns(
        {criterion.flag: criterion.is_met() for criterion in criteria}
    )
    return flagged.withColumns(
        {"criteria_met": met_count, "passes": met_count == len(criteria)}
    )


def screen_years(periods: DataFrame) -> DataFrame:
    """Return the yearly rows of current ``periods`` with ``fiscal_year``, metrics and screen flags.

    The result is partitioned by symbol, so downstream per-symbol operations need no extra shuffle.
    """
    years = periods.filter(col("frequency") == YEARLY).repartition("symbol")
    return with_screen_flags(with_metrics(years)).withColumn(
        "fiscal_year", year("period_end")
    )


def latest(years: DataFrame) -> DataFrame:
    """Return the row with the latest ``period_end`` for each symbol."""
    row_number = F.row_number().over(newest_first())
    return years.withColumn("_age", row_number).filter(col("_age") == 1).drop("_age")


def latest_per_calendar_year(years: DataFrame) -> DataFrame:
    """Keep each symbol's latest fiscal year ending in each calendar year."""
    is_last = ~newer("fiscal_year").eqNullSafe(col("fiscal_year"))
    return years.withColumn("_is_last", is_last).filter("_is_last").drop("_is_last")


def compare_screen_results(
    symbols: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Compare each symbol's latest yearly screen result in the ``before`` and ``after`` periods."""

    def screen_latest_year(periods: DataFrame) -> DataFrame:
        years = screen_years(only_symbols(periods, symbols))
        return latest(years).select("symbol", "period_end", "passes")

    results_before = screen_latest_year(before).toDF(
        "symbol", "period_before", "passed_before"
    )
    results_after = screen_latest_year(after).toDF(
        "symbol", "period_after", "passes_after"
    )
    passed = col("passed_before")
    passes = col("passes_after")
    movement = (
        when(passed & passes, "stayed").when(passed, "left").when(passes, "entered")
    )
    return (
        symbols.join(results_before, "symbol", "left")
        .join(results_after, "symbol", "left")
        .fillna(False, ["passed_before", "passes_after"])
        .select("symbol", "period_before", "period_after", passed, passes)
        .withColumn("movement", movement.otherwise("out"))
    )


def trailing_year_screen(periods: DataFrame) -> DataFrame:
    """Return the quarters that pass the textbook value screen, based on trailing earnings."""
    quarters = with_textbook_metrics(periods.filter(col("frequency") == QUARTERLY))
    return quarters.filter(meets_criteria(TRAILING_VALUE_SCREEN))


def passing_as_of(
    years: DataFrame,
    dates: Sequence[dt.date],
    criteria: Sequence[Criterion] = STRICT_VALUE_SCREEN,
) -> DataFrame:
    """Return the symbols whose latest year as of each ``as_of_date`` meets the criteria.

    A year is effective from its end until the next year's end, so only passing rows need to be
    exploded by date.
    """

    def is_effective_on(date: Column) -> Column:
        return (col("period_end") <= date) & coalesce(date < col("next_end"), lit(True))

    return (
        years.withColumn("next_end", newer("period_end"))
        .filter(meets_criteria(criteria))
        .withColumn("as_of_date", explode(F.filter(lit(list(dates)), is_effective_on)))
    )


def compute_funnel(years: DataFrame) -> DataFrame:
    """Count the rows per year that meet each criterion, both individually and cumulatively."""
    steps, all_met = [], lit(True)
    for step_no, criterion in enumerate(VALUE_SCREEN, start=1):
        all_met = all_met & col(criterion.flag)
        steps.append(
            struct(
                lit(step_no).alias("step_no"),
                lit(criterion.metric).alias("metric"),
                count("*").alias("tested"),
                (count("*") - count(criterion.metric)).alias("missing"),
                count_if(criterion.flag).alias("met_alone"),
                count_if(all_met).alias("met_so_far"),
            )
        )
    yearly_counts = years.groupBy("fiscal_year").agg(array(*steps).alias("steps"))
    return yearly_counts.select("fiscal_year", inline_outer("steps"))


def find_near_misses(years: DataFrame) -> DataFrame:
    """Find the rows that fail exactly one criterion, with its metric, value and threshold."""
    failures = (
        when(
            ~col(criterion.flag),
            struct(
                lit(criterion.metric).alias("metric"),
                col(criterion.metric).alias("metric_value"),
                lit(float(criterion.threshold)).alias("threshold"),
            ),
        )
        for criterion in VALUE_SCREEN
    )
    misses = years.filter(col("criteria_met") == len(VALUE_SCREEN) - 1)
    return misses.withColumn("miss", coalesce(*failures)).select(
        "symbol", "period_end", "miss.*"
    )


def find_yearly_streaks(years: DataFrame) -> DataFrame:
    """Find each symbol's runs of consecutive calendar years with a passing row."""
    year_window = Window.partitionBy("symbol").orderBy("fiscal_year")
    return (
        years.withColumn(
            "final_year", F.max("fiscal_year").over(Window.partitionBy("symbol"))
        )
        .filter("passes")
        .withColumn("run", col("fiscal_year") - dense_rank().over(year_window))
        .groupBy("symbol", "final_year", "run")
        .agg(
            F.min("fiscal_year").alias("first_year"),
            F.max("fiscal_year").alias("last_year"),
        )
        .select(
            "symbol",
            "first_year",
            "last_year",
            (col("last_year") - col("first_year") + 1).alias("year_count"),
            (col("last_year") == col("final_year")).alias("ongoing"),
        )
    )


def sweep_thresholds(
    years: DataFrame, thresholds: Mapping[str, Sequence[float]] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count passing rows and symbols per combination of ``thresholds``, given to two decimals.

    Each row is expanded only to the thresholds it meets and is aggregated by symbol within its
    partition, so the single shuffle moves only a few counts per combination.
    """
    swept = [criterion for criterion in VALUE_SCREEN if criterion.metric in thresholds]
    fixed_flags = (
        col(criterion.flag) for criterion in VALUE_SCREEN if criterion not in swept
    )
    passing = years.filter(reduce(operator.and_, fixed_flags, lit(True)))
    grid = years.sparkSession.range(1, numPartitions=1)
    for criterion in swept:
        name = f"{criterion.metric}_limit"
        threshold = explode(
            lit([float(value) for value in thresholds[criterion.metric]])
        )
        is_met = COMPARISONS[criterion.comparison](col(criterion.metric), col(name))
        passing = passing.withColumn(name, threshold).filter(is_met)
        grid = grid.withColumn(name, threshold)

    threshold_cols = [f"{metric}_limit" for metric in thresholds]
    symbol_counts = passing.groupBy("symbol", *threshold_cols).agg(
        count("*").alias("periods")
    )
    return (
        symbol_counts.unionByName(
            grid.select(*threshold_cols), allowMissingColumns=True
        )
        .groupBy(*threshold_cols)
        .agg(
            coalesce(F.sum("periods"), lit(0)).alias("period_count"),
            count("symbol").alias("symbol_count"),
        )
        .withColumns({name: col(name).cast("decimal(4,2)") for name in threshold_cols})
    )


def watchlist_scorecard(watchlists: DataFrame, latest_years: DataFrame) -> DataFrame:
    """Summarise each watchlist's screen results and best symbol, breaking ties alphabetically."""
    entries = watchlists.select("watchlist_id", "symbol").distinct()
    scores = latest_years.select("symbol", "criteria_met", "passes")
    sort_key = when(col("passes").isNotNull(), struct(-col("criteria_met"), "symbol"))
    with_symbol = entries.filter("symbol IS NOT NULL")
    no_symbol = entries.filter("symbol IS NULL")
    return (
        salted_join(
            with_symbol, scores, ["symbol"], spread_by="watchlist_id", how="left"
        )
        # Null symbols bypass the join: they never match and would all be shuffled to one task.
        .unionByName(no_symbol, allowMissingColumns=True)
        .groupBy("watchlist_id")
        .agg(
            count("symbol").alias("symbol_count"),
            count("passes").alias("covered_count"),
            count_if("passes").alias("passing_count"),
            avg("criteria_met").alias("mean_criteria_met"),
            F.min(sort_key)["symbol"].alias("best_symbol"),
        )
    )
