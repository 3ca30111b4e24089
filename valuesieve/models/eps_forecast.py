"""Quarterly EPS forecasting with a single market-wide linear model.

Each quarter's features come from the company's history: recent level, trend and seasonality.
Scaling by the company's mean absolute EPS lets all companies share the weights. These minimise the
absolute error by iteratively reweighted least squares (IRLS), for robustness to one-off charges.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Mapping
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    month,
    sort_array,
    tanh,
)

from valuesieve.columns import QUARTERLY
from valuesieve.distributed.ranking import order_statistics, count_values
from valuesieve.functions.conversion import finite_or_null

HISTORY_QUARTERS = 8
FEATURES = (
    "previous_eps",
    "year_mean",
    "year_median",
    "two_year_mean",
    "two_year_median",
    "same_quarter",
    "same_quarter_before",
    "season_effect",
)
_FIT_ITERATIONS = 4
_SMALL_ERROR = 0.05
_RIDGE_PENALTY = 1.0


def build_quarterly_examples(periods: DataFrame) -> DataFrame:
    """Build ``FEATURES`` from past data only, for each quarter with at least eight earlier ones.

    Each symbol's latest quarter is flagged as ``held_out``.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("period_end")
    season_window = Window.partitionBy("symbol", month("period_end")).orderBy(
        "period_end"
    )
    prior_seasons_window = season_window.rowsBetween(Window.unboundedPreceding, -1)
    eps_lags = [
        lag("eps", offset).over(symbol_window)
        for offset in range(1, HISTORY_QUARTERS + 1)
    ]

    def trailing_mean(value: Column, quarters: int) -> Column:
        return avg(value).over(symbol_window.rowsBetween(-quarters, -1))

    def trailing_median(quarters: int) -> Column:
        sorted_eps = sort_array(array(*eps_lags[:quarters]))
        return (sorted_eps[quarters // 2 - 1] + sorted_eps[quarters // 2]) / 2

    eps = col("eps")
    deviation = tanh((eps - col("year_mean")) / col("scale"))
    seasonal_deviation = F.sum(deviation).over(prior_seasons_window) / (
        count(deviation).over(prior_seasons_window) + 1
    )
    same_quarter = coalesce(lag(eps).over(season_window), col("year_mean"))
    return (
        periods.filter((col("frequency") == QUARTERLY) & eps.isNotNull())
        .withColumns(
            {
                "has_history": eps_lags[-1].isNotNull(),
                "held_out": lead("period_end").over(symbol_window).isNull(),
                "scale": trailing_mean(F.abs(eps), HISTORY_QUARTERS) + 0.01,
                "previous_eps": eps_lags[0],
                "year_mean": trailing_mean(eps, 4),
                "year_median": trailing_median(4),
                "two_year_mean": trailing_mean(eps, HISTORY_QUARTERS),
                "two_year_median": trailing_median(HISTORY_QUARTERS),
            }
        )
        .withColumns(
            {
                "same_quarter": same_quarter,
                "same_quarter_before": coalesce(
                    lag(eps, 2).over(season_window), same_quarter
                ),
                "season_effect": coalesce(seasonal_deviation * col("scale"), lit(0.0)),
            }
        )
        .filter("has_history")
        .select("symbol", "period_end", "eps", "held_out", "scale", *FEATURES)
    )


def _weighted_sum(weights: Mapping[str, float]) -> Column:
    return reduce(
        operator.add, (col(name) * weight for name, weight in weights.items())
    )


def forecast(weights: Mapping[str, float]) -> Column:
    """Return a finite, non-null EPS forecast for a row of ``build_quarterly_examples``."""
    return coalesce(finite_or_null(_weighted_sum(weights)), col("previous_eps"))


def fit_weights(training: DataFrame) -> dict[str, float]:
    """Fit one weight per feature. Each iteration aggregates the normal equations over all rows.

    The fit is initialised at the trailing four-quarter mean and regularised towards it, so it stays
    close to that mean when there is little data.
    """
    terms = (*FEATURES, "eps")
    pairs = list(itertools.combinations_with_replacement(terms, 2))
    weighted_sums = array(*(F.sum(col("trust") * col(a) * col(b)) for a, b in pairs))
    scaled = training.select(
        *(finite_or_null(col(name) / col("scale")).alias(name) for name in terms)
    )
    prior = np.array([float(name == "year_mean") for name in FEATURES])
    weights = dict(zip(FEATURES, prior.tolist()))
    for _ in range(_FIT_ITERATIONS):
        error = greatest(F.abs(col("eps") - _weighted_sum(weights)), lit(_SMALL_ERROR))
        totals = (
            scaled.dropna().withColumn("trust", 1 / error).agg(weighted_sums).first()[0]
        )
        moments = np.zeros((len(terms), len(terms)))
        moments[np.triu_indices(len(terms))] = [total or 0.0 for total in totals]
        moments += np.triu(moments, 1).T
        regularised_gram = moments[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(FEATURES))
        solution = np.linalg.solve(
            regularised_gram, moments[:-1, -1] + _RIDGE_PENALTY * prior
        )
        # Round so that forecasts do not depend on task completion order.
        weights = dict(zip(FEATURES, solution.round(6).tolist()))
    return weights


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the median absolute error of the model and of a naive previous-quarter baseline."""
    errors = [
        F.abs(col(prediction_col) - col("actual_eps")).alias(method)
        for method, prediction_col in {
            "model": "forecast_eps",
            "previous_quarter": "previous_eps",
        }.items()
    ]
    unpivoted = forecasts.unpivot("symbol", errors, "method", "error")
    return order_statistics(
        count_values(unpivoted, ["method"], "error"), ["method"]
    ).select(
        "method",
        col("value_count").alias("symbol_count"),
        col("median").alias("median_absolute_error"),
    )
