"""Listing a landing folder with many tasks.

Spark's file sources list a folder in the driver, skip empty files and names that start with ``.``
or ``_``, and cannot open a name with a colon. Here every file counts and every name is verbatim.
A landing folder may have any of three forms::

    documents/AA.json                   flat
    documents/shard=17/AA.json          in shards, which may hold further shards
    documents/manifest.parquet/...      with a table whose column ``path`` names its files

The names at the top, or those of the manifest, are dealt out page by page. Many tasks then look up
the files and walk the shards, so no process holds a whole folder. A file system gives the pages of
one level only in turn, which makes shards or a manifest faster for a large folder; ``manifests``
writes the latter. Subfolders that are not shards are ignored.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, substring_index

from valuesieve.functions.files import symbol_from_file_name
from valuesieve.sources.filesystem import SharedPath
from valuesieve.workspace import (
    materialize,
    small_table,
    stage_parts,
    default_task_count,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_PREFIX = "shard="
MANIFEST = "manifest.parquet"
# Stage in a subfolder so that listings never include partial files from lost or speculative tasks.
STAGING_DIR = ".drafts"
PATH_SCHEMA = "path STRING"
PAGE_ENTRIES = 10_000
# When files share a name, keep the one that sorts highest by these columns.
FILE_VERSION_COLUMNS = ("landed_at", "size", "path")

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "landed_at": pa.timestamp("us", "UTC"), "size": "int64"}
)


def _paginate(entries: Iterable) -> Iterator[list]:
    entries = iter(entries)
    while page := list(islice(entries, PAGE_ENTRIES)):
        yield page


def _iter_entry_names(fs: FileSystem, folder: str) -> Iterator[str]:
    if fs.type_name != "local":
        yield from (entry.base_name for entry in fs.get_file_info(FileSelector(folder)))
        return
    with os.scandir(folder) as entries:
        # Non-UTF-8 names are decoded with replacement characters and later reported as not found.
        yield from (
            os.fsencode(entry.name).decode(errors="replace") for entry in entries
        )


def _get_file_info(fs: FileSystem, path: str) -> FileInfo:
    try:
        return fs.get_file_info(path)
    except OSError:
        return FileInfo(path, FileType.Unknown)


def _iter_files(fs: FileSystem, entry: FileInfo) -> Iterator[FileInfo]:
    """Yield ``entry`` if it is not a folder, or recursively yield its files if it is a shard."""
    if entry.type != FileType.Directory:
        yield entry
    elif entry.base_name.startswith(SHARD_PREFIX):
        if fs.type_name == "local":
            children = (
                _get_file_info(fs, f"{entry.path}/{name}")
                for name in _iter_entry_names(fs, entry.path)
            )
        else:
            children = fs.get_file_info(FileSelector(entry.path))
        for child in children:
            yield from _iter_files(fs, child)


def iter_top_level_batches(uri: str) -> Iterator[pa.RecordBatch]:
    """Yield batches with the ``path`` of each top-level entry, without per-entry lookups."""
    for page in _paginate(_iter_entry_names(*FileSystem.from_uri(uri))):
        yield pa.record_batch({"path": page})


def iter_file_batches(uri: str, paths: Iterable[str]) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``path``, ``landed_at`` and ``size`` for the files at or under ``paths``."""
    fs, root = FileSystem.from_uri(uri)

    def iter_file_metadata(path: str) -> Iterator[tuple]:
        if ".." in path.split("/"):
            raise ValueError(f"{path!r} lies outside the folder {uri}")
        for file in _iter_files(fs, _get_file_info(fs, f"{root}/{path}")):
            metadata = (file.mtime, file.size) if file.is_file else (None, None)
            yield file.path.removeprefix(f"{root}/"), *metadata

    for page in _paginate(file for path in paths for file in iter_file_metadata(path)):
        yield pa.record_batch(list(zip(*page, strict=True)), _LISTING_SCHEMA)


def list_top_level_paths(trigger_df: DataFrame, folder: str) -> DataFrame:
    """Run ``iter_top_level_batches``, triggered by a single-row DataFrame or micro-batch."""
    uri = SharedPath(trigger_df.sparkSession, folder).uri()

    def list_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (page for _ in batches for page in iter_top_level_batches(uri))

    return trigger_df.mapInArrow(list_paths, PATH_SCHEMA)


def describe_files(paths_df: DataFrame, folder: str) -> DataFrame:
    """Resolve batch or streaming paths to each file's ``file_name`` and ``FILE_VERSION_COLUMNS``."""
    uri = SharedPath(paths_df.sparkSession, folder).uri()

    def fetch_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_file_batches(
            uri, (path for batch in batches for path in batch["path"].to_pylist())
        )

    return (
        paths_df.dropna()
        .repartition(default_task_count(paths_df.sparkSession), "path")
        .mapInArrow(fetch_metadata, "path STRING, landed_at TIMESTAMP, size BIGINT")
        .select(
            substring_index("path", "/", -1).alias("file_name"), *FILE_VERSION_COLUMNS
        )
    )


def find_manifest(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the folder's manifest, or ``None`` if it has none."""
    path = f"{folder}/{MANIFEST}"
    return path if SharedPath(spark, path).is_folder() else None


def _is_mounted(folder: SharedPath) -> bool:
    return folder.uri().startswith("file:")


def walk_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``describe_files`` on every file in a folder and its shards, ignoring any manifest."""
    root = SharedPath(spark, folder)
    if _is_mounted(root):
        return describe_files(
            list_top_level_paths(spark.range(1, numPartitions=1), folder), folder
        )
    # Arrow would fetch a whole remote directory listing at once, while Hadoop's client paginates.
    page_dfs = (
        small_table(spark, zip(page), PATH_SCHEMA)
        for page in _paginate(root.paged_child_names())
    )
    return describe_files(
        stage_parts(spark, (df.coalesce(1) for df in page_dfs), PATH_SCHEMA), folder
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the ``file_name``, ``landed_at``, ``size`` and relative ``path`` of every file.

    No file is opened. Files are deduplicated by name, keeping the latest. An entry whose lookup
    fails, such as a broken link or a file present only in the manifest, has a null time and size.
    """
    if manifest := find_manifest(spark, folder):
        files_df = describe_files(
            spark.read.schema(PATH_SCHEMA).parquet(manifest).select("path"), folder
        )
    else:
        files_df = walk_folder(spark, folder)
    latest_version = F.max(struct(*FILE_VERSION_COLUMNS)).alias("file")
    return materialize(
        files_df.groupBy("file_name").agg(latest_version).select("file_name", "file.*")
    )


def filter_symbol_files(files_df: DataFrame, suffix: str) -> DataFrame:
    """Filter to files named ``<symbol><suffix>`` and add a ``symbol`` column."""
    symbol = symbol_from_file_name(col("file_name"), suffix)
    return files_df.withColumn("symbol", symbol).filter(symbol.isNotNull())


def list_symbol_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return the ``list_folder`` rows for files named ``<symbol><suffix>``, with their ``symbol``."""
    return filter_symbol_files(list_folder(spark, folder), suffix)
