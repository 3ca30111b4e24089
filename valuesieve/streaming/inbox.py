"""Streaming readers for the input tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, monotonically_increasing_id, xxhash64

from valuesieve.sources.filesystem import SharedPath
from valuesieve.sources.outputs import Outputs
from valuesieve.sources.table_folder import with_join_hint
from valuesieve.sources.tables import SCHEMAS, read_table, table_path
from valuesieve.workspace import materialize

MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 1000


def find_new_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compute ``source.exceptAll(target)``, shuffling only hashes for rows common to both."""
    # Spark's hash functions skip nulls, so add null flags to capture their positions.
    hash_inputs = [*source.columns, *map(isnull, source.columns)]
    hashes = {"_long_hash": xxhash64(*hash_inputs), "_short_hash": F.hash(*hash_inputs)}
    source, target = source.withColumns(hashes), target.withColumns(hashes)
    hash_diff = source.select(*hashes).exceptAll(target.select(*hashes)).distinct()
    candidate_hashes = with_join_hint(materialize(hash_diff))
    source, target = (
        df.join(candidate_hashes, list(hashes), "left_semi") for df in (source, target)
    )
    return source.exceptAll(target).drop(*hashes)


def _append_to_inbox(outputs: Outputs, table: str, df: DataFrame) -> str:
    """Append rows missing from the table's inbox as several new files and return the inbox path."""
    spark = outputs.spark
    inbox = outputs.path(f"inbox/{table}")
    reader = spark.read.schema(SCHEMAS[table])
    if SharedPath(spark, inbox).exists():
        df = materialize(find_new_rows(df, reader.parquet(inbox).drop("part")))
    partition = monotonically_increasing_id() % MIN_BATCHES
    df.withColumn("part", partition).write.partitionBy("part").mode("append").parquet(
        inbox
    )
    if not reader.parquet(inbox).inputFiles():
        # Write an empty file to trigger an empty batch, so the job still creates its tables.
        df.write.parquet(f"{inbox}/part=0")
    return inbox


def stream_table(outputs: Outputs, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema as a stream of bounded micro-batches.

    A table stored as a folder is read in place, and files added later are picked up by the stream.
    Other tables are rewritten in full, so their new rows are first staged in the job's inbox.
    """
    spark = outputs.spark
    folder = table_path(data_dir, table)
    if not SharedPath(spark, folder).is_folder():
        folder = _append_to_inbox(outputs, table, read_table(spark, data_dir, table))
    files = spark.read.schema(SCHEMAS[table]).parquet(folder).inputFiles()
    files_per_batch = min(math.ceil(len(files) / MIN_BATCHES), MAX_FILES_PER_BATCH)
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch or MAX_FILES_PER_BATCH)
        # By default Spark ignores files more than a week older than the newest one it has seen.
        .option("maxFileAge", "36500d")
        .parquet(folder)
        .drop("part")
    )
