"""Anomaly detection for reported periods that are likely to contain vendor errors.

Each period gets signals that do not depend on a company's size or currency: violated accounting
identities, unusual ratios, and screen inputs that spike relative to both neighbouring periods.
Each signal's baseline is estimated from market-wide quantiles, which are robust to the errors
being detected.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    broadcast,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from valuesieve.columns import PERIOD_KEY
from valuesieve.distributed.ranking import with_rank
from valuesieve.functions.conversion import finite_or_null
from valuesieve.functions.ratios import EQUITY, SHARES
from valuesieve.operators.metrics import newer, older

# Screen inputs that are point-in-time balances, and so change little between periods.
_STABLE_INPUTS = (
    SHARES,
    EQUITY,
    "common_stock_total_equity",
    "total_current_assets",
    "total_current_liabilities",
    "long_term_debt_total",
)
_SCREEN_INPUTS = (
    *_STABLE_INPUTS,
    "short_long_term_debt_total",
    "net_income",
    "dividends_paid",
    "eps",
)
# Standard deviations between the 2nd and 98th percentiles of a normal distribution.
_DEVIATIONS_IN_RANGE = 4.107
_MIN_SPREAD = 0.01


def _log_ratio(first: Column, second: Column, scale: Column) -> Column:
    """Approximate ln(first / second) for amounts well above ``scale``; defined for any sign."""
    return asinh(try_divide(first, scale)) - asinh(try_divide(second, scale))


def _scaled_log_ratio(first: Column, second: Column) -> Column:
    return _log_ratio(first, second, (F.abs(first) + F.abs(second)) / 1000 + 1)


def _spike(name: str) -> Column:
    """Return the smaller-magnitude log ratio against the two nearest periods.

    Using the smaller one avoids flagging a permanent level shift.
    """
    prev_ratio = _scaled_log_ratio(col(name), coalesce(older(name), newer(name, 2)))
    next_ratio = _scaled_log_ratio(col(name), coalesce(newer(name), older(name, 2)))
    return when(F.abs(prev_ratio) < F.abs(next_ratio), prev_ratio).when(
        prev_ratio.isNotNull(), next_ratio
    )


def _signal_columns() -> dict[str, Column]:
    assets = col("total_assets")
    income = col("net_income")
    shares = col(SHARES)
    liabilities_and_equity = col("total_liab") + col(EQUITY)
    newly_null_flags = (
        (isnull(name) & isnotnull(older(name))).cast("int") for name in _SCREEN_INPUTS
    )
    return {
        "balance_sheet_gap": _scaled_log_ratio(assets, liabilities_and_equity),
        "eps_against_net_income": _log_ratio(
            col("eps") * shares, income, F.abs(shares) / 10
        ),
        "net_income_against_assets": asinh(try_divide(income, assets) * 10),
        "dividends_against_assets": asinh(try_divide("dividends_paid", assets) * 10),
        "current_against_total_assets": asinh(
            try_divide("total_current_assets", assets)
        ),
        "lost_inputs": reduce(operator.add, newly_null_flags) / len(_SCREEN_INPUTS),
        **{f"{name}_spike": _spike(name) for name in _STABLE_INPUTS},
    }


def compute_period_signals(periods: DataFrame) -> DataFrame:
    """Compute one column per signal for each joined period, null where inputs are missing."""
    signals = _signal_columns()
    signals_df = periods.select(
        *PERIOD_KEY, *(value.alias(name) for name, value in signals.items())
    )
    return signals_df.withColumns({name: finite_or_null(col(name)) for name in signals})


def fit_signal_baselines(signals: DataFrame) -> DataFrame:
    """Return one row per frequency with each signal's ``centre`` and ``spread``."""

    def estimate_baseline(name: str) -> Column:
        quantiles = percentile_approx(name, [0.02, 0.5, 0.98], 2000)
        robust_stddev = (quantiles[2] - quantiles[0]) / _DEVIATIONS_IN_RANGE
        spread = greatest(robust_stddev, lit(_MIN_SPREAD))
        return struct(quantiles[1].alias("centre"), spread.alias("spread")).alias(name)

    return signals.groupBy("frequency").agg(
        *map(estimate_baseline, signals.drop(*PERIOD_KEY).columns)
    )


def score_periods(signals: DataFrame, baselines: DataFrame) -> DataFrame:
    """Rank periods by ``anomaly_score`` and report the signal farthest from its baseline.

    The score is the signals' negative log-likelihood, up to a constant, under heavy-tailed (Cauchy)
    distributions, so several moderate outliers outweigh a single extreme one. ``place`` 1 is the
    most anomalous period.
    """
    names = signals.drop(*PERIOD_KEY).columns

    def abs_z_score(name: str) -> Column:
        distance = F.abs(col(name) - col(f"norm.{name}.centre")) / col(
            f"norm.{name}.spread"
        )
        return coalesce(distance, lit(0.0))

    main_signal = greatest(
        *(struct(col(n).alias("size"), lit(n).alias("name")) for n in names)
    )
    baselines = baselines.select("frequency", struct(*names).alias("norm"))
    scored = (
        signals.join(broadcast(baselines), "frequency")
        .withColumns({name: abs_z_score(name) for name in names})
        .select(
            *PERIOD_KEY,
            reduce(operator.add, (log1p(col(n) ** 2) for n in names)).alias(
                "anomaly_score"
            ),
            main_signal["name"].alias("main_signal"),
            main_signal["size"].alias("main_signal_deviations"),
        )
    )
    sort_key = struct(-col("anomaly_score"), *PERIOD_KEY)
    return with_rank(scored, "place", sort_key, spread_by="symbol")
