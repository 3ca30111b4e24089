"""Screening criteria. A null metric never satisfies a criterion."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

COMPARISONS = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge}
MATCH_MODES = {"all": operator.and_, "any": operator.or_}


@dataclass(frozen=True)
class Criterion:
    """A single screening filter, such as ``Criterion("pe", "<", 15)``."""

    metric: str
    comparison: str
    threshold: float

    def __post_init__(self) -> None:
        if self.comparison not in COMPARISONS:
            raise ValueError(
                f"Unknown comparison {self.comparison!r}; use {list(COMPARISONS)}."
            )

    @property
    def flag(self) -> str:
        """Name of the boolean column indicating whether the criterion is met."""
        return f"{self.metric}_ok"

    def is_met(self) -> Column:
        """Return whether the criterion is met, treating null as false."""
        condition = COMPARISONS[self.comparison](
            col(self.metric), float(self.threshold)
        )
        return coalesce(condition, lit(False))


# The nine criteria of the value screen, in report order.
VALUE_SCREEN = (
    Criterion("market_cap", ">", 50_000_000),
    Criterion("pb", "<", 2),
    Criterion("dividend_yield", ">", 0),
    Criterion("pe", "<", 20),
    Criterion("roe", ">", 0.05),
    Criterion("de", "<", 1),
    Criterion("current_ratio", ">", 1.5),
    Criterion("eps_growth", ">", 0),
    Criterion("peg", "<", 2),
)
SCREEN_METRICS = tuple(criterion.metric for criterion in VALUE_SCREEN)

# Zero and negative ratios satisfy the upper bounds above; the strict screen excludes them.
STRICT_VALUE_SCREEN = VALUE_SCREEN + tuple(
    Criterion(criterion.metric, ">", 0)
    for criterion in VALUE_SCREEN
    if criterion.comparison == "<"
)

# Apply the same thresholds to textbook ratios and trailing twelve-month (TTM) earnings.
_TRAILING_METRICS = {
    "dividend_yield": "yield_per_share",
    "pe": "ttm_pe",
    "roe": "ttm_roe",
    "de": "de_long_term",
    "eps_growth": "ttm_growth",
    "peg": "ttm_peg",
}
TRAILING_VALUE_SCREEN = tuple(
    replace(criterion, metric=_TRAILING_METRICS.get(criterion.metric, criterion.metric))
    for criterion in VALUE_SCREEN
)


def meets_criteria(criteria: Iterable[Criterion], match: str = "all") -> Column:
    """Return whether a row meets ``all`` or ``any`` of ``criteria``, which must not be empty."""
    if match not in MATCH_MODES:
        raise ValueError(f"Unknown match mode {match!r}; use {list(MATCH_MODES)}.")
    return reduce(MATCH_MODES[match], (criterion.is_met() for criterion in criteria))
