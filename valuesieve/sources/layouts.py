"""Two Parquet layouts that let Spark find a symbol's rows without a full scan.

*Clustered* tables hold one large value per key, such as a document, and suit multi-symbol lookups.
*Bucketed* tables hold many rows per symbol, and join with each other without a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from valuesieve.sources.filesystem import SharedPath

ROW_GROUP_ROWS = 128
# Keep false positives rare even when a lookup probes each Bloom filter with thousands of keys.
_FALSE_POSITIVE_RATE = 1e-6


def clustered_writer(df: DataFrame, key: str) -> DataFrameWriter:
    """Build a writer range-partitioned by ``key``, with small sorted row groups and Bloom filters."""
    sorted_df = df.repartitionByRange(key).sortWithinPartitions(key)
    return sorted_df.write.options(
        **{
            "parquet.block.row.count.limit": ROW_GROUP_ROWS,
            "parquet.enable.dictionary": False,
            f"parquet.bloom.filter.enabled#{key}": True,
            f"parquet.bloom.filter.expected.ndv#{key}": ROW_GROUP_ROWS,
            f"parquet.bloom.filter.fpp#{key}": _FALSE_POSITIVE_RATE,
        }
    )


def bucketed_writer(
    df: DataFrame, num_buckets: int, partition_by: Sequence[str], sort_by: Sequence[str]
) -> DataFrameWriter:
    """Build a writer for ``save_bucketed``: one sorted file per partition and ``symbol`` bucket."""
    # Each task sorts everything it writes, so scale tasks with buckets and leave headroom for skew.
    num_tasks = max(2 * num_buckets, df.sparkSession.sparkContext.defaultParallelism)
    repartitioned_df = df.repartition(
        num_tasks, *partition_by, pmod(F.hash("symbol"), lit(num_buckets))
    )
    return repartitioned_df.write.bucketBy(num_buckets, "symbol").sortBy(
        "symbol", *sort_by
    )


def _catalog_entry(spark: SparkSession, folder: str) -> tuple[str, str]:
    location = SharedPath(spark, folder).absolute()
    return f"valuesieve_{hashlib.sha256(location.encode()).hexdigest()[:24]}", location


def save_bucketed(spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
    """Save as an external table, since Spark stores bucketing metadata only in its catalog."""
    table_name, location = _catalog_entry(spark, folder)
    # A folder that was deleted and is being rewritten may have left a stale catalog entry.
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    writer.saveAsTable(table_name, path=location)


def read_bucketed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    num_buckets: int,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
) -> DataFrame:
    """Read a folder written by ``save_bucketed``, registering it in the catalog if needed."""
    table_name, location = _catalog_entry(spark, folder)
    if not spark.catalog.tableExists(table_name):
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause} "
            f"CLUSTERED BY (symbol) SORTED BY ({', '.join(['symbol', *sort_by])}) "
            f"INTO {num_buckets} BUCKETS LOCATION :location",
            {"location": location},
        )
        if partition_by:
            spark.catalog.recoverPartitions(table_name)
    return spark.table(table_name).select(*schema.names)
