"""Sigma-clipped summary statistics for financial ratios.

The values retained after any number of passes lie in an interval, so each group's state is just a
lower and an upper limit. Input rows are never rewritten or shuffled: each pass is a single scan
that aggregates to one row per year and metric.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, stddev_samp, when

from valuesieve.workspace import materialize, small_table

NORM_METRICS = ("pe", "pb", "roe", "de", "current_ratio")
_GROUP_KEY = ["fiscal_year", "metric"]
_LIMITS_SCHEMA = (
    "fiscal_year INT, metric STRING, low DOUBLE, high DOUBLE, round_count INT"
)


def _summarise_within_limits(
    values: DataFrame, limits: Mapping[tuple, tuple]
) -> DataFrame:
    """Aggregate the values within each group's limits, or all values if it has no limits."""
    rows = (group + bounds for group, bounds in limits.items())
    limits_df = small_table(values.sparkSession, rows, _LIMITS_SCHEMA)
    inlier_value = when(col("value").between(col("low"), col("high")), col("value"))
    return (
        values.join(broadcast(limits_df), _GROUP_KEY, "left")
        .fillna({"low": -math.inf, "high": math.inf, "round_count": 0})
        .groupBy(*_GROUP_KEY, "low", "high", "round_count")
        .agg(
            count("*").alias("value_count"),
            count(inlier_value).alias("kept_count"),
            avg(inlier_value).alias("mean_value"),
            stddev_samp(inlier_value).alias("std_value"),
            F.min(inlier_value).alias("smallest"),
            F.max(inlier_value).alias("largest"),
        )
    )


def _tighten_limits(group: Row, sigmas: float) -> tuple[float, float, int] | None:
    """Return the group's limits after one more pass, or None if no values would be dropped."""
    if group.smallest == group.largest:
        return None
    low, high = (group.mean_value + sign * sigmas * group.std_value for sign in (-1, 1))
    if not (group.smallest < low or group.largest > high):
        return None
    return max(low, group.low), min(high, group.high), group.round_count + 1


def compute_sigma_clipped_stats(
    years: DataFrame,
    metrics: Sequence[str] = NORM_METRICS,
    sigmas: float = 3,
    max_passes: int = 10,
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation per year and metric.

    Each pass drops values more than ``sigmas`` standard deviations from the mean. ``round_count``
    is the number of passes that dropped at least one value.
    """
    wide_df = materialize(years.select("fiscal_year", *metrics))
    values = wide_df.unpivot("fiscal_year", list(metrics), "metric", "value").dropna(
        subset="value"
    )
    limits: dict[tuple, tuple] = {}
    for _ in range(max_passes):
        updated_limits = {
            (group.fiscal_year, group.metric): bounds
            for group in _summarise_within_limits(values, limits).collect()
            if (bounds := _tighten_limits(group, sigmas))
        }
        if not updated_limits:
            break
        limits |= updated_limits
    return _summarise_within_limits(values, limits).select(
        *_GROUP_KEY,
        "value_count",
        "kept_count",
        "round_count",
        "mean_value",
        "std_value",
    )
