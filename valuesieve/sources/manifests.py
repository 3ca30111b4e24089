"""Writing the manifest of a landing folder, so that no later job has to enumerate the folder.

A manifest is an append-only Parquet table with an entry for each state in which a file was seen.
Batch jobs read it with many tasks, and a stream reads only the entries that are new to it. It has
one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, struct, when

from valuesieve.sources.filesystem import SharedPath
from valuesieve.sources.listing import (
    STAGING_DIR,
    MANIFEST,
    describe_files,
    find_manifest,
    walk_folder,
)
from valuesieve.workspace import materialize, small_table

ADDED = "added"
CHANGED = "changed"
UNCHANGED = "unchanged"
GONE = "gone"
_MANIFEST_SCHEMA = "path STRING, landed_at TIMESTAMP, size BIGINT"


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest (empty if missing). Entries from other writers may contain only a path."""
    if manifest := find_manifest(spark, folder):
        return spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest)
    return small_table(spark, [], _MANIFEST_SCHEMA)


def _append_to_manifest(entries_df: DataFrame, folder: str) -> None:
    spark = entries_df.sparkSession
    writer = entries_df.hint("rebalance").write
    if manifest := find_manifest(spark, folder):
        if not entries_df.isEmpty():
            writer.mode("append").parquet(manifest)
        return
    # Stage the first write: a partial manifest would hide the folder's other files from readers.
    staging_path = f"{folder}/{STAGING_DIR}/{uuid.uuid4().hex}"
    writer.parquet(staging_path)
    SharedPath(spark, staging_path).move_to(f"{folder}/{MANIFEST}")


def record_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Append new and changed ``describe_files`` rows to the manifest; return all with ``change``.

    A file is ``added`` if the manifest lacked its path, ``gone`` if it can no longer be found, and
    ``changed`` if no entry matches its time and size. Recording the same files again is a no-op.
    """
    version = struct("landed_at", "size")
    manifest_df = read_manifest(files_df.sparkSession, folder).select(
        "path", version.alias("entry")
    )
    change_type = (
        when(count("entry") == 0, ADDED)
        .when(col("size").isNull(), GONE)
        .when(bool_or(version == col("entry")), UNCHANGED)
        .otherwise(CHANGED)
    )
    entries_by_file = files_df.join(manifest_df, "path", "left").groupBy(
        *files_df.columns
    )
    classified_df = materialize(entries_by_file.agg(change_type.alias("change")))
    new_entries_df = classified_df.filter(col("change").isin(ADDED, CHANGED))
    _append_to_manifest(new_entries_df.select("path", "landed_at", "size"), folder)
    return classified_df


def index_folder(
    spark: SparkSession, folder: str, expected: DataFrame | None = None
) -> DataFrame:
    """Create or update a folder's manifest and return every file with its ``change``.

    ``expected`` has a ``path`` for each file that may have landed. If given, only those paths and
    the ones already recorded are looked up, in parallel. The folder is never listed, even if flat.
    """
    if expected is None:
        found_df = materialize(walk_folder(spark, folder))
    else:
        candidates_df = describe_files(expected.select("path").distinct(), folder)
        found_df = materialize(candidates_df.dropna(subset="size"))
    recorded_paths_df = read_manifest(spark, folder).select("path").distinct()
    unmatched_df = describe_files(
        recorded_paths_df.join(found_df, "path", "left_anti"), folder
    )
    return record_files(found_df.union(unmatched_df), folder)
