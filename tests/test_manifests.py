"""Manifests that follow their landing folders."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_tuples
from tests.markets import START_TIME
from valuesieve.cli import main
from valuesieve.sources import manifests
from valuesieve.sources.filesystem import SharedPath
from valuesieve.sources.folders import deliver_files, read_folder
from valuesieve.sources.listing import MANIFEST, list_folder
from valuesieve.sources.manifests import index_folder, read_manifest
from valuesieve.workspace import small_table


def fail(*arguments):
    raise InterruptedError


@pytest.fixture
def changes(spark, tmp_path):
    return lambda: dict(
        collect_sorted_tuples(index_folder(spark, str(tmp_path)), "path", "change")
    )


def test_indexing_appends_only_new_and_changed_files(spark, tmp_path, land, changes):
    initial_files = {"A.json": "a", ".keep": "", "shard=1/B:1.json": "b", "C.json": "c"}
    land(initial_files)
    initial_listing = collect_sorted_tuples(list_folder(spark, str(tmp_path)))
    assert changes() == dict.fromkeys(initial_files, "added")
    assert collect_sorted_tuples(list_folder(spark, str(tmp_path))) == initial_listing

    land({"A.json": "restated", "_D.json": ""})
    (tmp_path / "C.json").unlink()
    steady_state = dict.fromkeys([*initial_files, "_D.json"], "unchanged") | {
        "C.json": "gone"
    }
    assert changes() == steady_state | {"A.json": "changed", "_D.json": "added"}
    manifest_files = set((tmp_path / MANIFEST).iterdir())
    assert (
        changes() == steady_state
        and set((tmp_path / MANIFEST).iterdir()) == manifest_files
    )
    assert read_manifest(spark, str(tmp_path)).count() == 6


def test_external_manifest_entries_are_preserved_and_backfilled(
    tmp_path, land, changes
):
    land({"2024/A.json": "a", "B.json": "b"})
    external_entries = pa.table({"path": ["2024/A.json", "2024/A.json", None]})
    pq.write_to_dataset(external_entries, tmp_path / MANIFEST)
    assert changes() == {"2024/A.json": "changed", "B.json": "added"}


def test_interrupted_initial_indexing_does_not_hide_files(
    spark, tmp_path, land, changes, monkeypatch
):
    land({"A.json": "a"})
    monkeypatch.setattr(SharedPath, "move_to", fail)
    with pytest.raises(InterruptedError):
        changes()
    land({"B.json": "b"})
    assert collect_sorted_tuples(list_folder(spark, str(tmp_path)), "path") == [
        ("A.json",),
        ("B.json",),
    ]


def test_indexing_from_ticker_list_skips_directory_listing(
    spark, tmp_path, land, monkeypatch
):
    codes = ["A", "A", "NA", "NEVER", "", "../prices/A"]
    land(
        {
            "list.csv": "\n".join(
                ["Code,Type", *(f"{code},Common Stock" for code in codes)]
            )
        }
    )
    land(
        dict.fromkeys(
            ["docs/A.json", "docs/NA.json", "docs/UNLISTED.json", "prices/A.csv"], ""
        )
    )
    monkeypatch.setattr(manifests, "walk_folder", fail)
    folder_args = [
        "--document-folder",
        f"{tmp_path}/docs",
        "--price-folder",
        f"{tmp_path}/prices",
    ]
    main(["index_folders", *folder_args, "--csv-path", f"{tmp_path}/list.csv"])
    assert collect_sorted_tuples(list_folder(spark, folder_args[1]), "path") == [
        ("A.json",),
        ("NA.json",),
    ]
    assert collect_sorted_tuples(list_folder(spark, folder_args[3]), "path") == [
        ("A.csv",)
    ]


def test_retry_after_interrupted_delivery_adds_all_files_to_manifest(
    spark, tmp_path, changes, monkeypatch
):
    def deliver(*names):
        rows = [(name, START_TIME, name.lower()) for name in names]
        files_df = small_table(
            spark, rows, "file_name STRING, landed_at TIMESTAMP, body STRING"
        )
        return deliver_files(files_df, str(tmp_path))

    assert changes() == {}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("valuesieve.sources.folders.record_files", fail)
        deliver("A")
    assert deliver("A", "B") == 1
    assert collect_sorted_tuples(read_folder(spark, str(tmp_path)), "body") == [
        ("a",),
        ("b",),
    ]
