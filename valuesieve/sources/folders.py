"""Reading and filling landing folders, which hold one small file per symbol.

Tasks open the files through Arrow's file systems, so that every name is verbatim and a file that
cannot be read costs only its own row.
"""

from __future__ import annotations

import math
import os
import sys
import time
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, pmod, unix_micros, xxhash64

from valuesieve.sources.filesystem import SharedPath
from valuesieve.sources.listing import (
    STAGING_DIR,
    SHARD_PREFIX,
    describe_files,
    list_folder,
    list_symbol_files,
    find_manifest,
)
from valuesieve.sources.manifests import record_files
from valuesieve.workspace import materialize, default_task_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPEN_COST_BYTES = 32 << 10
_BATCH_BYTES = 8 << 20
_TASKS_PER_BUCKET = 64
_RETRY_DELAYS = (0.1, 1.0)
_NON_RETRYABLE_ERRORS = (
    FileNotFoundError,
    IsADirectoryError,
    NotADirectoryError,
    PermissionError,
)
_DELIVERY_SCHEMA = pa.schema({"path": pa.string(), "is_new": pa.bool_()})


def repartition_by_size(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing to balance read cost across tasks, to within one file.

    File names are hashed into buckets, and each bucket is split by cumulative cost, so that no task
    needs to process more than one bucket of the listing.
    """
    num_tasks = default_task_count(files_df.sparkSession)
    num_buckets = math.ceil(num_tasks / _TASKS_PER_BUCKET)
    tasks_per_bucket = num_tasks // num_buckets
    bucket = pmod(xxhash64("file_name"), lit(num_buckets))
    cost = coalesce("size", lit(0)) + OPEN_COST_BYTES
    bucket_window = Window.partitionBy(bucket)
    cost_midpoint = F.sum(cost).over(bucket_window.orderBy("file_name")) - cost / 2
    partition_id = bucket * tasks_per_bucket + floor(
        tasks_per_bucket * cost_midpoint / F.sum(cost).over(bucket_window)
    )
    assigned_df = files_df.withColumn("_task", partition_id.cast("int"))
    return assigned_df.repartitionById(
        num_buckets * tasks_per_bucket, col("_task")
    ).drop("_task")


def read_file(fs: FileSystem, root: str, path: str) -> tuple[bytes | None, str | None]:
    """Return ``(content, None)`` or ``(None, error)``, retrying errors that may be transient.

    If the root folder is unreachable, the error is not specific to the file, so the task fails.
    """
    for delay in (*_RETRY_DELAYS, None):
        try:
            with fs.open_input_file(f"{root}/{path}") as file:
                return file.read(), None
        except OSError as error:
            if delay is not None and not isinstance(error, _NON_RETRYABLE_ERRORS):
                time.sleep(delay)
            elif fs.get_file_info(root).type != FileType.Directory:
                raise
            else:
                return None, f"{type(error).__name__}: {error}"


def _read_batch(
    fs: FileSystem, root: str, files: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    results, buffered_bytes = [], 0
    for end, file in enumerate(files.select(["path", "size"]).to_pylist(), 1):
        # Opening a pipe or a device could block indefinitely.
        if file["size"] is None:
            results.append((None, "Not found, or not a regular file"))
        else:
            results.append(read_file(fs, root, file["path"]))
            buffered_bytes += file["size"]
        if buffered_bytes >= _BATCH_BYTES or end == len(files):
            bodies, errors = zip(*results, strict=True)
            chunk = files[end - len(results) : end]
            chunk = chunk.append_column("body", pa.array(bodies, pa.binary()))
            yield chunk.append_column("read_error", pa.array(errors, pa.string()))
            results, buffered_bytes = [], 0


def with_file_contents(files: DataFrame, folder: str) -> DataFrame:
    """Add each listed file's raw ``body``, or a null body and a ``read_error`` on failure."""
    uri = SharedPath(files.sparkSession, folder).uri()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            yield from _read_batch(fs, root, batch)

    schema = f"{files.schema.toDDL()}, body BINARY, read_error STRING"
    contents_df = repartition_by_size(files).mapInArrow(read_files, schema)
    return contents_df.withColumn("body", col("body").cast("string"))


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a folder listing with each file's UTF-8 ``body`` or ``read_error``."""
    return with_file_contents(list_folder(spark, folder), folder)


def read_symbol_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Read files named ``<symbol><suffix>`` into ``symbol`` and ``body`` (null if unreadable)."""
    return with_file_contents(list_symbol_files(spark, folder, suffix), folder).select(
        "symbol", "body"
    )


def deliver_files(files: DataFrame, folder: str) -> int:
    """Write a DataFrame of files into a folder's shards and return the number of new files.

    Each file is written atomically and never overwritten. ``landed_at`` becomes the modification
    time on a mounted file system; others set their own. If the folder has a manifest, files are
    recorded there once written, including any that an interrupted run wrote but did not record.
    """
    spark = files.sparkSession
    SharedPath(spark, f"{folder}/{STAGING_DIR}").make_folder()
    uri = SharedPath(spark, folder).uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        staging_path = f"{root}/{STAGING_DIR}/{uuid.uuid4().hex}"
        for batch in batches:
            paths, is_new_flags = [], []
            names, shards, mtimes = (column.to_pylist() for column in batch.columns[:3])
            for name, shard, mtime_us, body in zip(
                names, shards, mtimes, batch["body"], strict=True
            ):
                if "/" in name:
                    raise ValueError(f"{name!r} is not the name of a file")
                path = f"{SHARD_PREFIX}{shard}/{name}"
                if (
                    is_new := fs.get_file_info(f"{root}/{path}").type
                    == FileType.NotFound
                ):
                    with fs.open_output_stream(
                        staging_path, compression=None
                    ) as stream:
                        stream.write(body.as_buffer())
                    if fs.type_name == "local":
                        os.utime(staging_path, ns=(mtime_us * 1000,) * 2)
                    fs.create_dir(f"{root}/{SHARD_PREFIX}{shard}")
                    fs.move(staging_path, f"{root}/{path}")
                paths.append(path)
                is_new_flags.append(is_new)
            yield pa.record_batch([paths, is_new_flags], _DELIVERY_SCHEMA)

    shard = pmod(xxhash64("file_name"), lit(default_task_count(spark)))
    body = col("body").cast("binary")
    contents_df = files.select("file_name", shard, unix_micros("landed_at"), body)
    delivered_df = contents_df.mapInArrow(write_files, "path STRING, is_new BOOLEAN")
    if find_manifest(spark, folder):
        delivered_df = materialize(delivered_df)
        record_files(describe_files(delivered_df.select("path"), folder), folder)
    return delivered_df.filter("is_new").count()


def unpack_files(files: DataFrame, folder: str) -> str:
    """Restore a table of files as a new landing folder and return its path."""
    if SharedPath(files.sparkSession, folder).exists():
        raise FileExistsError(f"Will not unpack into the existing folder {folder}")
    deliver_files(files, folder)
    return folder
