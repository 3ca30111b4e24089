"""Hot key detection and salting to mitigate data skew in joins and windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
)

from valuesieve.workspace import small_table

ROWS_PER_TASK = 50_000
MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_TASK = 100


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame | None:
    """Return keys with too many rows for one task and their salt counts (``ways``), or None.

    Row counts are estimated from a sample, since they affect only partitioning, not results.
    Any key beyond the ``MAX_HOT_KEYS`` largest accounts for a negligible fraction of the rows.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    hot_keys_df = (
        rows.sample(fraction, seed=0)
        .groupBy(*key)
        .agg(ceil(count("*") / (fraction * rows_per_task)).cast("int").alias("ways"))
        .filter(col("ways") > 1)
        .orderBy(desc("ways"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = hot_keys_df.collect()
    return (
        broadcast(small_table(rows.sparkSession, hot_keys, hot_keys_df.schema.toDDL()))
        if hot_keys
        else None
    )


def with_salt(
    rows: DataFrame, hot_keys_df: DataFrame | None, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Add a ``salt`` column: a 1-based hash bucket of ``spread_by`` for hot keys, otherwise 0.

    The salt is deterministic, so a retried task sends each row to the same partition.
    Null keys are salted like any other key.
    """
    if hot_keys_df is None:
        return rows.withColumn("salt", lit(0))
    salt = coalesce(pmod(F.hash(spread_by), col("ways")) + 1, lit(0))
    renamed_df = hot_keys_df.withColumnsRenamed({name: f"hot_{name}" for name in key})
    join_condition = [col(name).eqNullSafe(col(f"hot_{name}")) for name in key]
    return (
        rows.join(renamed_df, join_condition, "left")
        .withColumn("salt", salt)
        .drop(*renamed_df.columns)
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Perform a salted inner or left join, replicating ``lookup_df`` rows only for hot keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    which is not the case when the lookup ends in an aggregate or a window.
    """
    hot_keys_df = find_hot_keys(rows, key, rows_per_task)
    if hot_keys_df is None:
        return rows.join(lookup_df, list(key), how)
    salt_values = coalesce(sequence(lit(1), col("ways")), lit([0]))
    replicated_df = lookup_df.join(hot_keys_df, list(key), "left").withColumn(
        "salt", explode(salt_values)
    )
    salted_df = with_salt(rows, hot_keys_df, key, spread_by)
    return salted_df.join(replicated_df.drop("ways"), [*key, "salt"], how).drop("salt")
