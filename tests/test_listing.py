"""Listing and reading landing folders. The failures are made up for the tests."""

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from tests.compare import by, collect_sorted_tuples
from valuesieve.sources import listing
from valuesieve.sources.folders import (
    repartition_by_size,
    read_file,
    read_folder,
    with_file_contents,
)
from valuesieve.sources.listing import (
    describe_files,
    iter_file_batches,
    list_folder,
    iter_top_level_batches,
)
from valuesieve.workspace import small_table


def test_flat_folder_is_listed_lazily_in_batches(tmp_path, land, monkeypatch):
    monkeypatch.setattr(listing, "PAGE_ENTRIES", 10)
    names = [f"{n}.json" for n in range(25)]
    land(dict.fromkeys(names, ""))
    batches = list(iter_top_level_batches(tmp_path.as_uri()))
    assert list(map(len, batches)) == [10, 10, 5]
    assert {path.as_py() for batch in batches for path in batch["path"]} == set(names)
    remaining = iter(names)
    assert len(next(iter_file_batches(tmp_path.as_uri(), remaining))) == 10
    assert len(list(remaining)) == 15


@pytest.mark.parametrize("pattern", ["{n}.json", "shard={shard}/{n}.json"])
def test_file_metadata_lookups_are_distributed_across_tasks(
    spark, tmp_path, land, pattern
):
    land({pattern.format(n=n, shard=n % 64): "" for n in range(640)})
    top_level_df = small_table(
        spark, [(name,) for name in os.listdir(tmp_path)], listing.PATH_SCHEMA
    )
    partition_sizes = Counter(
        collect_sorted_tuples(
            describe_files(top_level_df, str(tmp_path)).select(spark_partition_id())
        )
    )
    assert partition_sizes.total() == 640 and max(partition_sizes.values()) < 640 / 3


def test_read_folder_includes_shards_and_ignores_other_subfolders(
    spark, tmp_path, land
):
    land({"_A.json": "top", "shard=0/.keep": "", "shard=1/shard=x/B:1.json": "deep"})
    land(
        {
            "shard=0/C.json": "older",
            "shard=1/C.json": "newer",
            "archive/D.json": "ignored",
        }
    )
    os.utime(tmp_path / "shard=0/C.json", (0, 0))
    assert collect_sorted_tuples(
        read_folder(spark, str(tmp_path)), "file_name", "size", "body"
    ) == [
        (".keep", 0, ""),
        ("B:1.json", 4, "deep"),
        ("C.json", 5, "newer"),
        ("_A.json", 3, "top"),
    ]


def test_remote_filesystem_follows_same_listing_rules(tmp_path, land):
    land(
        {
            "shard=0/.keep": "",
            "shard=0/shard=x/B.json": "deep",
            "shard=0/other/C.json": "ignored",
        }
    )
    remote_fs = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    assert list(listing._iter_entry_names(remote_fs, "")) == ["shard=0"]
    files = listing._iter_files(remote_fs, remote_fs.get_file_info("shard=0"))
    assert sorted((file.base_name, file.size) for file in files) == [
        (".keep", 0),
        ("B.json", 4),
    ]


def test_remote_folder_listing_is_paginated(spark, tmp_path, land, monkeypatch):
    def spy_small_table(session, rows, schema):
        page_sizes.append(len(rows := list(rows)))
        return small_table(session, rows, schema)

    land(
        {f"{n}.json": "x" * n for n in range(22)}
        | {".keep": "", "_A.json": "", "shard=0/B": ""}
    )
    (tmp_path / "nothing").mkdir()
    mounted_listing = collect_sorted_tuples(list_folder(spark, str(tmp_path)))
    page_sizes = []
    monkeypatch.setattr(listing, "_is_mounted", lambda folder: False)
    monkeypatch.setattr(listing, "PAGE_ENTRIES", 10)
    monkeypatch.setattr(listing, "small_table", spy_small_table)
    assert collect_sorted_tuples(list_folder(spark, str(tmp_path))) == mounted_listing
    assert len(mounted_listing) == 25 and page_sizes == [10, 10, 6]
    assert list_folder(spark, f"{tmp_path}/nothing").isEmpty()


def test_manifest_determines_which_files_are_read(spark, tmp_path, land):
    land({"A.json": "a", "2024/B.json": "", "unlisted.json": "x"})
    paths = ["A.json", "A.json", "2024/B.json", "gone.json", None]
    pq.write_to_dataset(pa.table({"path": paths}), tmp_path / listing.MANIFEST)
    rows = collect_sorted_tuples(read_folder(spark, str(tmp_path)), "file_name", "body")
    assert rows == [("A.json", "a"), ("B.json", ""), ("gone.json", None)]
    with pytest.raises(ValueError, match="outside the folder"):
        list(iter_file_batches(tmp_path.as_uri(), ["../secret.json"]))


@pytest.mark.parametrize("tasks", [8, 200])
def test_repartition_by_size_balances_bytes_across_partitions(spark, configure, tasks):
    configure({"spark.sql.shuffle.partitions": str(tasks)})
    size = when(col("id") < 20 * tasks, 10 << 20).otherwise(100).alias("size")
    files_df = spark.range(100 * tasks).select(
        col("id").cast("string").alias("file_name"), size
    )
    partition_stats_df = (
        repartition_by_size(files_df)
        .groupBy(spark_partition_id())
        .agg(F.sum("size"), count("*"))
    )
    _, partition_bytes, file_counts = zip(
        *collect_sorted_tuples(partition_stats_df), strict=True
    )
    assert len(partition_bytes) >= tasks and sum(file_counts) == 100 * tasks
    assert max(partition_bytes) < 1.15 * sum(partition_bytes) / len(partition_bytes)


def test_unreadable_files_produce_error_rows(spark, tmp_path, land):
    land({"good": "text", "removed": "x"})
    os.mkfifo(tmp_path / "pipe")
    (tmp_path / "loop").symlink_to("loop")
    files_df = list_folder(spark, str(tmp_path))
    (tmp_path / "removed").unlink()
    rows_by_name = by("file_name", with_file_contents(files_df, str(tmp_path)))
    assert (rows_by_name["good"]["body"], rows_by_name.pop("good")["read_error"]) == (
        "text",
        None,
    )
    assert len(rows_by_name) == 3 and all(
        row["body"] is None and row["read_error"] for row in rows_by_name.values()
    )
    assert rows_by_name["removed"]["read_error"].startswith("FileNotFoundError")


class FlakyFileSystem:
    """A file system stub whose first ``failures`` attempts to open a file time out."""

    def __init__(self, failures):
        self.failures = failures
        self.get_file_info = LocalFileSystem().get_file_info

    def open_input_file(self, path):
        self.failures -= 1
        if self.failures >= 0:
            raise TimeoutError("no answer")
        return LocalFileSystem().open_input_file(path)


def test_read_file_retries_transient_errors_and_raises_on_missing_folder(
    tmp_path, land
):
    land({"A": "text"})
    assert read_file(FlakyFileSystem(1), str(tmp_path), "A") == (b"text", None)
    assert read_file(FlakyFileSystem(9), str(tmp_path), "A") == (
        None,
        "TimeoutError: no answer",
    )
    with pytest.raises(FileNotFoundError):
        read_file(LocalFileSystem(), f"{tmp_path}/unmounted", "A")
