"""As-of and range joins by symbol and date.

Both expect at most a few rows per symbol and day, such as daily prices rather than raw quotes.
The work per symbol is then bounded by its date range, regardless of polling frequency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    floor,
    sequence,
    struct,
    unix_date,
    when,
)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    left_on: str,
    right_on: str,
    max_age_days: int | None = None,
    prefer_latest: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row for its symbol on or before its date.

    Rows with no match, or a match older than ``max_age_days``, get nulls. ``prefer_latest`` names
    a column of ``right`` to rank eligible rows by instead of ``right_on``. The join is a union and
    a single sort, so rows never fan out. ``tasks`` sets the number of partitions by symbol, which
    later windows and joins on symbol reuse; by default the session configuration applies.
    """
    rank_column = prefer_latest or right_on
    left_columns = left.drop("symbol").columns
    right_columns = right.drop("symbol").columns
    right_struct = struct(
        rank_column, *(name for name in right_columns if name != rank_column)
    )
    left_df = left.select(
        "symbol", col(left_on).alias("day"), struct(*left_columns).alias("ask")
    )
    right_df = right.select(
        "symbol", col(right_on).alias("day"), right_struct.alias("offer")
    )
    running_window = (
        Window.partitionBy("symbol")
        .orderBy("day", col("ask").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    combined = left_df.unionByName(
        right_df.filter(col("day").isNotNull()), allowMissingColumns=True
    )
    if tasks is not None:
        combined = combined.repartition(tasks, "symbol")
    matched = combined.withColumn("offer", F.max("offer").over(running_window)).filter(
        col("ask").isNotNull()
    )
    if max_age_days is not None:
        is_fresh = datediff("day", f"offer.{right_on}") <= max_age_days
        matched = matched.withColumn("offer", when(is_fresh, col("offer")))
    return matched.select("symbol", "ask.*", "offer.*")


def span_join(
    spans: DataFrame, daily_df: DataFrame, *, on: str, bucket_days: int
) -> DataFrame:
    """Left-join each span to its symbol's daily rows from ``first_day`` through ``last_day``.

    Dates are bucketed, so each day is compared only with spans that overlap its bucket. A span
    also produces a row with a null day for each unmatched bucket, which aggregates ignore.
    """

    def date_bucket(date_column: str) -> Column:
        return floor(unix_date(date_column) / bucket_days)

    span_buckets = explode(sequence(date_bucket("first_day"), date_bucket("last_day")))
    daily_df = daily_df.withColumnRenamed("symbol", "_symbol")
    same_bucket = (col("symbol") == col("_symbol")) & (
        col("_bucket") == date_bucket(on)
    )
    in_range = col(on).between(col("first_day"), col("last_day"))
    joined = spans.withColumn("_bucket", span_buckets).join(
        daily_df, same_bucket & in_range, "left"
    )
    return joined.drop("_symbol", "_bucket")
