"""Store all line items of a period in one VARIANT column and filter on any of them.

Companies report an open-ended set of items. A single column needs no predefined list of names,
avoids name collisions between items or with built columns, and accepts new items without schema changes.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    map_filter,
    posexplode_outer,
    size,
    struct,
    to_variant_object,
    try_variant_get,
    when,
)

from valuesieve.columns import REPORT_FIELDS, STATEMENT_TYPES
from valuesieve.functions.criteria import COMPARISONS
from valuesieve.functions.ratios import ratio

ITEMS = "items"
# Spark's variant path syntax does not support escaping.
_PATH_SAFE_NAME_RE = re.compile(r"[^'?]+")


@dataclass(frozen=True)
class Item:
    """A line item identified by its statement and exact name."""

    statement: str
    name: str

    def __post_init__(self) -> None:
        if self.statement not in STATEMENT_TYPES:
            raise ValueError(
                f"Unknown statement {self.statement!r}; use {list(STATEMENT_TYPES)}."
            )

    def amount(self) -> Column:
        """Extract the amount from a ``with_items`` row; null if it is missing or non-numeric."""
        if _PATH_SAFE_NAME_RE.fullmatch(self.name):
            return try_variant_get(
                ITEMS, f"$.{self.statement}['{self.name}']", "double"
            )
        return try_variant_get(ITEMS, f"$.{self.statement}", "map<string, double>")[
            self.name
        ]


@dataclass(frozen=True)
class ItemFilter:
    """A threshold filter on a line item, or on its ratio to the ``per`` item."""

    item: Item
    comparison: str
    threshold: float
    per: Item | None = None

    def __post_init__(self) -> None:
        if self.comparison not in COMPARISONS:
            raise ValueError(
                f"Unknown comparison {self.comparison!r}; use {list(COMPARISONS)}."
            )

    def passing_value(self) -> Column:
        """Return the compared value if it passes, else null. A zero denominator gives 0, as in other ratios."""
        value = (
            ratio(self.item.amount(), self.per.amount())
            if self.per
            else self.item.amount()
        )
        return when(COMPARISONS[self.comparison](value, float(self.threshold)), value)


def with_items(fundamentals: DataFrame) -> DataFrame:
    """Replace a build's report columns with ``items``, holding their numeric values, and ``item_count``."""

    def is_amount(name: Column, amount: Column) -> Column:
        return amount.isNotNull() & ~name.isin(*REPORT_FIELDS)

    amounts = {
        statement: map_filter(statement, is_amount) for statement in STATEMENT_TYPES
    }
    return (
        fundamentals.withColumns(amounts)
        .withColumn("item_count", reduce(operator.add, map(size, STATEMENT_TYPES)))
        .withColumn(ITEMS, to_variant_object(struct(*STATEMENT_TYPES)))
        .drop(*STATEMENT_TYPES)
    )


def apply_item_filters(stored: DataFrame, filters: Sequence[ItemFilter]) -> DataFrame:
    """Return each row once per filter it passes, with a 1-based ``filter_no`` and ``filter_value``.

    All filters are evaluated in a single scan, without a shuffle.
    """
    values = array(*(item_filter.passing_value() for item_filter in filters)).cast(
        "array<double>"
    )
    return (
        stored.select(*stored.drop(ITEMS).columns, values.alias("values"))
        .select("*", posexplode_outer("values").alias("filter_no", "filter_value"))
        .filter(col("filter_value").isNotNull())
        .withColumn("filter_no", col("filter_no") + 1)
        .drop("values")
    )
