"""Exact ranks and medians over groups that are too large for one task.

A window or ``percentile`` sends a whole group, such as a year of market data, to a single task.
This module range-partitions the rows evenly instead. Each partition is processed independently,
then offset using a summary of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, rank, spark_partition_id, when

from valuesieve.workspace import materialize


def _range_partition(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    # Range bounds come from a random sample, so materialize to keep partition IDs stable.
    partitioned_df = df.repartitionByRange(*sort_cols)
    return materialize(partitioned_df.withColumn("_slice", spark_partition_id()))


def with_rank(
    df: DataFrame,
    rank_col: str,
    sort_key: Column,
    *,
    spread_by: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the group with a smaller ``sort_key``.

    ``sort_key`` may be a struct. Neither it nor the group columns may be null. Ties are distributed
    across partitions by the ``spread_by`` column, so frequent values do not cause skew.
    """
    partition_cols = ["_slice", *group]
    partitioned_df = _range_partition(
        df.withColumn("_order", sort_key), [*group, "_order", spread_by]
    )
    ranked_df = partitioned_df.withColumn(
        "_rank", rank().over(Window.partitionBy(*partition_cols).orderBy("_order"))
    )

    # These windows run only on the summary, which has at most one row per partition and group.
    running_window = Window.partitionBy(*group).orderBy("_slice")
    # Ties that span multiple partitions take their rank from the first of those partitions.
    tie_window = Window.partitionBy(*group, "_top")
    offsets_df = (
        ranked_df.groupBy(*partition_cols)
        .agg(count("*"), F.max("_order"), F.max("_rank"))
        .toDF(*partition_cols, "_rows", "_top", "_at")
        .withColumn("_before", F.sum("_rows").over(running_window) - col("_rows"))
        .withColumn("_top_rank", F.min(col("_before") + col("_at")).over(tie_window))
        .select(
            *partition_cols,
            "_before",
            lag("_top").over(running_window).alias("_carried"),
            lag("_top_rank").over(running_window).alias("_carried_rank"),
        )
    )
    global_rank = when(
        col("_order") == col("_carried"), col("_carried_rank")
    ).otherwise(col("_before") + col("_rank"))
    return ranked_df.join(offsets_df, partition_cols).select(
        *df.columns, global_rank.alias(rank_col)
    )


def count_values(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Count each distinct non-null value per group, returned as ``value`` and ``copies``."""
    non_null_df = df.filter(col(value_col).isNotNull())
    return non_null_df.groupBy(*group, col(value_col).alias("value")).agg(
        count("*").alias("copies")
    )


def order_statistics(counts_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute value_count, distinct_values, low, median and high per group of ``count_values``.

    For an even count, the median is the mean of the two middle values. Group keys must be non-null.
    """
    partition_cols = ["_slice", *group]
    partitioned_df = _range_partition(counts_df, [*group, "value"])
    group_window = Window.partitionBy(*group)
    offsets_df = (
        partitioned_df.groupBy(*partition_cols)
        .agg(F.sum("copies").alias("_rows"))
        .withColumn(
            "_before",
            F.sum("_rows").over(group_window.orderBy("_slice")) - col("_rows"),
        )
        .withColumn("_total", F.sum("_rows").over(group_window))
    )
    running_count = F.sum("copies").over(
        Window.partitionBy(*partition_cols).orderBy("value")
    )
    twice_cumulative_count = 2 * (col("_before") + col("_in_slice"))
    lower_median = F.min(when(twice_cumulative_count >= col("_total"), col("value")))
    upper_median = F.min(when(twice_cumulative_count > col("_total"), col("value")))
    return (
        partitioned_df.withColumn("_in_slice", running_count)
        .join(offsets_df, partition_cols)
        .groupBy(*group)
        .agg(
            F.sum("copies").alias("value_count"),
            count("*").alias("distinct_values"),
            F.min("value").alias("low"),
            (lower_median / 2 + upper_median / 2).alias("median"),
            F.max("value").alias("high"),
        )
    )


def exact_medians(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values, omitting all-null groups."""
    return order_statistics(count_values(df, group, value_col), group).select(
        *group, "median"
    )
