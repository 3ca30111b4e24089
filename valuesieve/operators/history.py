"""Version history of stored periods: consecutive appends with identical values form one version."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from valuesieve.columns import PERIOD_KEY
from valuesieve.distributed.skew import ROWS_PER_TASK, find_hot_keys

_MAX_SLICES = 2000
_VERSION_COLUMNS = (
    *PERIOD_KEY,
    "version_no",
    "row_id",
    "valid_from",
    "valid_to",
    "copies",
    "content.*",
)


def _content_changed(window: WindowSpec) -> Column:
    return ~col("content").eqNullSafe(lag("content").over(window))


def _find_run_starts(appends: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Return the first row of each run of identical content, numbered by ``run_no`` per partition."""
    ordered_window = Window.partitionBy(*partition_keys).orderBy("row_id")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_start = coalesce(lead("position").over(ordered_window), col("group_rows") + 1)
    return (
        appends.withColumn("position", row_number().over(ordered_window))
        .withColumn("group_rows", count("*").over(unbounded_window))
        .withColumn("starts_run", _content_changed(ordered_window))
        .filter("starts_run")
        .select(
            *partition_keys,
            "row_id",
            "content",
            row_number().over(ordered_window).alias("run_no"),
            col("loaded_at").alias("valid_from"),
            lead("loaded_at").over(ordered_window).alias("valid_to"),
            (next_start - col("position")).alias("copies"),
        )
    )


def _with_row_id_slice(appends: DataFrame, num_slices: int) -> DataFrame:
    probabilities = [i / num_slices for i in range(1, num_slices)]
    boundaries = set(appends.approxQuantile("row_id", probabilities, 0.2 / num_slices))
    splits = [-math.inf, *sorted(boundaries), math.inf]
    return Bucketizer(splits=splits, inputCol="row_id", outputCol="slice").transform(
        appends
    )


def _merge_versions_across_slices(appends: DataFrame, num_slices: int) -> DataFrame:
    """Find runs within evenly sized ``row_id`` slices, then merge runs that span a slice boundary.

    Only the first and last run of each slice can be merged. Interior runs are already complete
    versions and only need to be offset by their slice's first version number.
    """
    slice_keys = [*PERIOD_KEY, "slice"]
    runs = _find_run_starts(_with_row_id_slice(appends, num_slices), slice_keys)
    is_first = col("run_no") == 1
    is_last = col("valid_to").isNull()

    period_window = Window.partitionBy(*PERIOD_KEY).orderBy("row_id")
    version_window = Window.partitionBy(*PERIOD_KEY, "version_no")
    run_no_delta = col("run_no") - lag("run_no").over(period_window)
    boundary_runs = (
        runs.filter(is_first | is_last)
        .withColumn(
            "step",
            when(is_first, _content_changed(period_window).cast("int")).otherwise(
                run_no_delta
            ),
        )
        .withColumn("version_no", F.sum("step").over(period_window).cast("int"))
    )
    merged_runs = (
        boundary_runs.withColumn("copies", F.sum("copies").over(version_window))
        .withColumn("valid_to", F.max("valid_to").over(version_window))
        .filter(col("step") > 0)
        .withColumn(
            "valid_to", coalesce("valid_to", lead("valid_from").over(period_window))
        )
    )
    interior_runs = (
        runs.filter(~is_first & ~is_last)
        .join(
            boundary_runs.filter(is_first).select(*slice_keys, "version_no"), slice_keys
        )
        .withColumn("version_no", col("version_no") + col("run_no") - 1)
    )
    return merged_runs.select(*_VERSION_COLUMNS).unionByName(
        interior_runs.select(*_VERSION_COLUMNS)
    )


def build_version_history(
    stored: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return one row per version, with its values, number of ``copies`` and validity interval.

    Each period is normally one window partition. Hot keys too large for one task are split into slices.
    """
    metadata_columns = ("row_id", "loaded_at")
    keys = list(PERIOD_KEY)
    content = struct(*stored.drop(*keys, *metadata_columns).columns).alias("content")
    appends = stored.select(*keys, *metadata_columns, content)
    hot_keys = find_hot_keys(stored, keys, rows_per_task)

    unskewed_rows = (
        appends if hot_keys is None else appends.join(hot_keys, keys, "left_anti")
    )
    versions = (
        _find_run_starts(unskewed_rows, keys)
        .withColumnRenamed("run_no", "version_no")
        .select(*_VERSION_COLUMNS)
    )
    if hot_keys is None:
        return versions
    num_slices = min(hot_keys.agg(F.sum("ways")).first()[0], _MAX_SLICES)
    skewed_rows = appends.join(hot_keys, keys, "left_semi")
    return versions.unionByName(_merge_versions_across_slices(skewed_rows, num_slices))
