"""Market-wide rankings, percentiles and valuation rollups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    inline_outer,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    struct,
    when,
)

from valuesieve.distributed.ranking import exact_medians, with_rank
from valuesieve.functions.criteria import SCREEN_METRICS
from valuesieve.operators.screening import latest, latest_per_calendar_year
from valuesieve.operators.universe import get_common_stocks
from valuesieve.workspace import materialize

PROFILE_COLUMNS = tuple(f"{metric}_pct" for metric in SCREEN_METRICS)
PERCENTILES = (10, 25, 50, 75, 90)
_QUANTILE_ACCURACY = 1000


def _compute_ranks(
    df: DataFrame,
    id_columns: Sequence[str],
    sort_exprs: Mapping[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Return ``id_columns`` with one rank per entry of ``sort_exprs``, computed in a single sort."""
    values = [expr.alias(name) for name, expr in sort_exprs.items()]
    unpivoted = df.unpivot([*group, *id_columns], values, "metric", "value")
    ranked = with_rank(
        unpivoted, "rank", col("value"), spread_by="symbol", group=[*group, "metric"]
    )
    ranks = (
        F.max(when(col("metric") == name, col("rank"))).alias(name)
        for name in sort_exprs
    )
    return ranked.groupBy(*group, *id_columns).agg(*ranks)


def compute_percentile_profiles(annual_periods: DataFrame) -> DataFrame:
    """For each symbol's latest complete year, compute the fraction of symbols below it per metric."""
    id_columns = ["symbol", "period_end"]
    complete_years = latest(annual_periods.dropna(subset=SCREEN_METRICS))
    complete_years = materialize(complete_years.select(*id_columns, *SCREEN_METRICS))
    symbol_count = complete_years.count()
    ranks = _compute_ranks(
        complete_years, id_columns, dict(zip(PROFILE_COLUMNS, map(col, SCREEN_METRICS)))
    )
    return ranks.withColumns(
        {name: (col(name) - 1) / symbol_count for name in PROFILE_COLUMNS}
    )


def rank_by_value(annual_periods: DataFrame, top_n: int = 25) -> DataFrame:
    """Return each year's ``top_n`` symbols by the sum of their P/E, P/B and return on equity ranks."""
    is_rankable = (col("pe") > 0) & (col("pb") > 0) & col("roe").isNotNull()
    candidates = latest_per_calendar_year(annual_periods).filter(is_rankable)
    # Round so that floating-point error does not break ties between equal ratios.
    sort_exprs = {
        "pe_rank": F.round("pe", 9),
        "pb_rank": F.round("pb", 9),
        "roe_rank": -F.round("roe", 9),
    }
    # Spark applies the limit on this window in every task before the shuffle.
    overall_rank = row_number().over(
        Window.partitionBy("fiscal_year").orderBy("rank_sum", "symbol")
    )
    return (
        _compute_ranks(
            candidates, ["symbol", "period_end"], sort_exprs, group=["fiscal_year"]
        )
        .withColumn("rank_sum", col("pe_rank") + col("pb_rank") + col("roe_rank"))
        .select(
            "fiscal_year",
            overall_rank.alias("place"),
            "symbol",
            "period_end",
            *sort_exprs,
            "rank_sum",
        )
        .filter(col("place") <= top_n)
    )


def valuation_rollup(annual_periods: DataFrame, tickers: DataFrame) -> DataFrame:
    """Compute counts and exact median valuations of common stocks by exchange and year, with subtotals."""
    exchange = coalesce(F.min("exchange_code"), lit("unknown")).alias("exchange_code")
    valuations = materialize(
        annual_periods.join(get_common_stocks(tickers, exchange), "symbol").select(
            "symbol", "exchange_code", "fiscal_year", "passes", "pe", "pb"
        )
    )
    exchange_code = col("exchange_code")
    all_exchanges = lit("ALL").alias("exchange_code")
    fiscal_year = col("fiscal_year")
    all_years = lit(0).alias("fiscal_year")
    grains = {
        "exchange_year": (exchange_code, fiscal_year),
        "exchange": (exchange_code, all_years),
        "year": (all_exchanges, fiscal_year),
        "total": (all_exchanges, all_years),
    }
    grouping_sets = (
        struct(lit(grain).alias("grain"), *dimensions)
        for grain, dimensions in grains.items()
    )
    cubed = valuations.select(
        "symbol", "passes", "pe", "pb", inline(array(*grouping_sets))
    )

    group_keys = ["grain", "exchange_code", "fiscal_year"]
    counts = cubed.groupBy(*group_keys).agg(
        count("*").alias("period_count"),
        count_distinct("symbol").alias("symbol_count"),
        count_if("passes").alias("passing_count"),
    )
    positive_ratios = cubed.unpivot(group_keys, ["pe", "pb"], "metric", "value").filter(
        col("value") > 0
    )
    medians = (
        exact_medians(positive_ratios, [*group_keys, "metric"], "value")
        .groupBy(*group_keys)
        .pivot("metric", ["pe", "pb"])
        .max("median")
        .withColumnsRenamed({"pe": "median_pe", "pb": "median_pb"})
    )
    return counts.join(medians, group_keys, "left")


def compute_metric_quantiles(
    annual_periods: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate each metric's quantiles per year using mergeable sketches with a rank error of 0.1%."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        struct(
            lit(metric).alias("metric"),
            count(metric).alias("value_count"),
            percentile_approx(metric, probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for metric in SCREEN_METRICS
    )
    return (
        annual_periods.groupBy("fiscal_year")
        .agg(array(*summaries).alias("summaries"))
        .select("fiscal_year", inline_outer("summaries"))
        .select("*", posexplode("estimates").alias("position", "estimate"))
        .select(
            "fiscal_year",
            "metric",
            get(lit(list(percentiles)), "position").alias("percent_point"),
            "value_count",
            "estimate",
        )
    )
