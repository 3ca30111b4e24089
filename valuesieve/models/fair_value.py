"""Fair price/book from a per-year cross-sectional regression on profitability and leverage.

Least squares needs only means and covariances, so all years are fitted in one aggregation with
map-side partial aggregates. A year's rows are never shuffled into a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    exp,
    expr,
    log,
    try_divide,
    var_pop,
    when,
)

MIN_ROWS_PER_YEAR = 5
# Below these tolerances, a variance or its unexplained fraction is floating-point noise.
_ROUNDING_VARIANCE = 1e-28
_COLLINEARITY_TOLERANCE = 1e-12


def select_training_sample(years: DataFrame) -> DataFrame:
    """Select the company years whose ratios are within plausible ranges for training."""
    is_plausible = (
        (col("pb") > 0) & col("roe").between(-1, 1) & col("de").between(0, 10)
    )
    return years.filter(is_plausible).select(
        "symbol", "period_end", "fiscal_year", "pb", "roe", "de"
    )


def fit_coefficients(sample: DataFrame) -> DataFrame:
    """Regress ln(pb) on roe and de for each year, returning the ``intercept`` and slopes.

    The de slope is fitted on the residual of de after regressing it on roe. A constant or collinear
    regressor gets slope 0, which does not affect the fitted values.
    """
    target = log("pb")
    roe_variance = var_pop("roe")
    de_variance = var_pop("de")

    def slope_on_roe(value: Column | str) -> Column:
        has_variance = roe_variance > _ROUNDING_VARIANCE
        return when(has_variance, covar_pop("roe", value) / roe_variance).otherwise(0.0)

    de_on_roe = slope_on_roe("de")
    residual_variance = de_variance - de_on_roe * covar_pop("roe", "de")
    residual_covariance = covar_pop("de", target) - de_on_roe * covar_pop("roe", target)
    is_identifiable = (
        residual_variance > _COLLINEARITY_TOLERANCE * de_variance + _ROUNDING_VARIANCE
    )
    de_slope = when(is_identifiable, residual_covariance / residual_variance).otherwise(
        0.0
    )
    roe_slope = slope_on_roe(target) - de_slope * de_on_roe
    intercept = avg(target) - roe_slope * avg("roe") - de_slope * avg("de")
    return (
        sample.groupBy("fiscal_year")
        .agg(
            count("*").alias("row_count"),
            intercept.alias("intercept"),
            roe_slope.alias("roe_slope"),
            de_slope.alias("de_slope"),
        )
        .filter(col("row_count") >= MIN_ROWS_PER_YEAR)
    )


def with_fair_value(sample: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Add ``fair_pb`` and ``price_to_fair`` (below 1 if undervalued), keeping only fitted years.

    ``coefficients`` has one row per calendar year, so it is small enough to broadcast.
    """
    log_fair_pb = expr("intercept + roe_slope * roe + de_slope * de")
    return (
        sample.join(broadcast(coefficients), "fiscal_year")
        .withColumn("fair_pb", exp(log_fair_pb))
        .withColumn("price_to_fair", try_divide("pb", "fair_pb"))
    )
