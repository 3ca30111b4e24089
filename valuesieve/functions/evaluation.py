"""Prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def once(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters read its result instead of recomputing it.

    Predicate pushdown inlines a projected expression at every reference to it in a filter.
    Spark cannot do this with generator output, so ``explode`` acts as an optimization barrier.
    """
    return explode(array(value))
