"""The append-only table of stored periods, in which a higher ``row_id`` supersedes a lower one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, max_by, monotonically_increasing_id

from valuesieve.columns import PERIOD_KEY


def latest_per_key(
    stored: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``row_id`` per key, with ``extra_aggs`` over all of the key's rows.

    Uses one ``max_by`` per column instead of a window, so a period with many appends is partially
    aggregated before the shuffle and unused columns are pruned from the scan.
    """
    latest_values = (
        max_by(name, "row_id").alias(name) for name in stored.drop(*keys).columns
    )
    return stored.groupBy(*keys).agg(*latest_values, *extra_aggs)


def current_periods(stored: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each period's latest row, preserving nulls, with ``extra_aggs`` over all of its rows."""
    return latest_per_key(stored, PERIOD_KEY, *extra_aggs)


def with_load_metadata(df: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Add ``loaded_at`` and a new ``row_id`` greater than any in ``stored``."""
    max_row_id = 0 if stored is None else stored.agg(F.max("row_id")).first()[0] or 0
    row_id = monotonically_increasing_id() + (max_row_id + 1)
    return df.withColumns({"row_id": row_id, "loaded_at": current_timestamp()})


def prepare_for_append(fundamentals: DataFrame, stored: DataFrame) -> DataFrame:
    """Add load metadata and align the columns with ``stored`` for appending."""
    return with_load_metadata(fundamentals, stored).select(*stored.columns)
