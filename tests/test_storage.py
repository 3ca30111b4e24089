"""Tests for lossless round trips and failure handling in the storage layer."""

import datetime as dt
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.compare import collect_sorted_tuples
from tests.markets import EDGE_CASE_SYMBOLS, START_TIME, day
from valuesieve.operators.universe import summarise_landed_files
from valuesieve.sources.csv_series import to_csv_series, parse_csv_series
from valuesieve.sources.folders import read_folder, unpack_files
from valuesieve.sources.table_folder import TableFolder
from valuesieve.workspace import small_table, stage, staging_scope


@pytest.fixture
def rows(spark):
    return lambda *pairs: small_table(spark, pairs, "symbol STRING, n INT")


def test_replace_supersedes_earlier_writes_without_deleting_files(
    spark, tmp_path, rows
):
    (tmp_path / "notes.txt").write_text("not ours")
    table = TableFolder(spark, str(tmp_path))
    snapshot_df = table.replace(rows(("A", 1)))
    table.add(rows(("A", 2)))
    assert collect_sorted_tuples(table.read()) == [("A", 1), ("A", 2)]
    table.replace(table.read().filter("n > 1"))
    assert collect_sorted_tuples(table.read()) == [("A", 2)]
    assert collect_sorted_tuples(snapshot_df) == [("A", 1)]
    assert (tmp_path / "notes.txt").read_text() == "not ours"


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = TableFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(("A", 1)))
    with pytest.raises(PySparkException):
        table.replace(table.read().filter(assert_true(col("n") > 1).isNull()))
    assert collect_sorted_tuples(table.read()) == [("A", 1)]
    table.add(rows(("B", 2)))
    assert collect_sorted_tuples(table.read()) == [("A", 1), ("B", 2)]


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_upsert_replaces_all_rows_per_key_before_and_after_compaction(
    spark, tmp_path, rows, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(
        "valuesieve.sources.table_folder.MAX_BROADCAST_KEYS", broadcast_keys
    )
    table = TableFolder(spark, str(tmp_path), key=["symbol"])
    table.replace(rows(("A", 1), ("A", 2), ("B", 3), ("C", 4)))
    table.add(rows(("A", 9), ("B", 9)))
    table.add(rows(("B", 5), ("B", 5), ("D", 6)))
    expected = [("A", 9), ("B", 5), ("B", 5), ("C", 4), ("D", 6)]
    assert (
        collect_sorted_tuples(TableFolder.open(spark, str(tmp_path)).read()) == expected
    )
    table.compact()
    assert len(table.live_writes()) == 1
    assert collect_sorted_tuples(table.read()) == expected


def test_compaction_rewrites_only_upserted_partitions(spark, tmp_path):
    def make_quarters_df(*values):
        return small_table(spark, values, "year INT, quarter INT, price INT")

    def upsert_and_count_retained_files(*values):
        files_before = set(table.read().inputFiles())
        table.add(make_quarters_df(*values))
        table.compact()
        return len(files_before & set(table.read().inputFiles()))

    key_columns = ["year", "quarter"]
    table = TableFolder(
        spark,
        f"{tmp_path}/a b",
        key=key_columns,
        partition_by=key_columns,
        required="price",
    )
    table.replace(
        make_quarters_df((2020, 1, 1), (2020, 2, 2), (2021, 1, 3), (2021, 2, 4))
    )
    assert upsert_and_count_retained_files((2020, 1, 5)) == 3
    assert upsert_and_count_retained_files((2022, 1, 6)) == 4
    assert upsert_and_count_retained_files((2021, 1, None)) == 4
    table.add(make_quarters_df((2020, 2, 7)))
    expected = [(2020, 1, 5), (2020, 2, 7), (2021, 2, 4), (2022, 1, 6)]
    assert collect_sorted_tuples(TableFolder.open(spark, table.path).read()) == expected
    table.compact()
    live_df = spark.read.option("basePath", f"{table.path}/_writes").parquet(
        *table.live_writes()
    )
    assert (
        collect_sorted_tuples(live_df, *key_columns, "price")
        == collect_sorted_tuples(table.read())
        == expected
    )
    assert (
        collect_sorted_tuples(table.replace(make_quarters_df((2020, 1, 8))))
        == collect_sorted_tuples(table.read())
        == [(2020, 1, 8)]
    )


def test_upsert_keeps_latest_version_regardless_of_write_order(spark, tmp_path, rows):
    table = TableFolder(spark, str(tmp_path), key=["symbol"], newest_by=["n"])
    table.add(rows(("A", 5), ("B", 1), ("C", 1)))
    table.add(rows(("A", 4), ("B", 2), ("C", 1)))
    assert collect_sorted_tuples(table.read()) == [("A", 5), ("B", 2), ("C", 1)]


def test_add_is_idempotent_per_batch_id(spark, tmp_path, rows):
    table = TableFolder(spark, str(tmp_path))
    for batch_id in (0, 0, 1, 1):
        table.add(rows(("A", batch_id)), batch_id)
    assert collect_sorted_tuples(table.read()) == [("A", 0), ("A", 1)]


def test_null_in_required_column_deletes_key(spark, tmp_path, rows):
    table = TableFolder(spark, str(tmp_path), key=["symbol"], required="n")
    table.replace(rows(("A", 1), ("A", 2), ("B", 3)))
    table.add(rows(("A", None), ("C", None)))
    assert collect_sorted_tuples(TableFolder.open(spark, str(tmp_path)).read()) == [
        ("B", 3)
    ]


def test_upserts_too_large_to_broadcast_are_compacted(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr("valuesieve.sources.table_folder.MAX_BROADCAST_KEYS", 1)
    table = TableFolder(spark, str(tmp_path), key=["symbol"])
    live_write_counts = []
    for symbol in "ABC":
        table.add(rows((symbol, 1)))
        table.compact_if_costly()
        live_write_counts.append(len(table.live_writes()))
    assert live_write_counts == [1, 2, 1]


def test_direct_csv_read_does_not_mix_replaced_and_current_exports(
    spark, tmp_path, rows
):
    table = TableFolder(spark, str(tmp_path), file_format="csv")
    for n in (1, 2):
        table.replace(rows(("A", n)))
    reader = spark.read.schema("symbol STRING, n INT").option("header", True)
    assert collect_sorted_tuples(reader.csv(table.path)) == []
    assert collect_sorted_tuples(reader.csv(table.live_writes())) == [("A", 2)]


def test_staging_scope_cleans_up_only_its_own_files(rows):
    outer_df = stage(rows(("A", 1)))
    with staging_scope():
        scoped_files = stage(outer_df).inputFiles()
    assert scoped_files and not any(
        Path(urlparse(file).path).exists() for file in scoped_files
    )
    assert collect_sorted_tuples(outer_df) == [("A", 1)]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    timestamp = dt.datetime(2024, 7, 1, 1, 2, 3, 456789, dt.UTC)
    texts = [*EDGE_CASE_SYMBOLS, "", None, "lone\rreturn", '"', "back\\"]
    values = [(text, 0.1 + 0.2, day("1996-02-29"), timestamp) for text in texts] + [
        (None,) * 4
    ]
    df = small_table(
        spark, values, "text STRING, number DOUBLE, day DATE, at TIMESTAMP"
    )
    table = TableFolder(spark, str(tmp_path), file_format="csv")
    assert collect_sorted_tuples(table.replace(df)) == collect_sorted_tuples(df)


def test_csv_series_has_header_and_is_sorted_descending(rows):
    series_df = to_csv_series(
        rows(*((symbol, n) for n in (2, 1, 3) for symbol in "AB")), "n"
    )
    assert collect_sorted_tuples(series_df) == [
        (s, f"symbol,n\n{s},3\n{s},2\n{s},1\n") for s in "AB"
    ]
    with pytest.raises(PySparkException, match="lacks the header"):
        parse_csv_series(series_df, "symbol STRING, other INT").collect()


def test_csv_series_round_trip_is_lossless_after_compaction(spark, tmp_path):
    schema = "symbol STRING, n DOUBLE, text STRING"
    texts = [*EDGE_CASE_SYMBOLS, "", None, '"', "b\\"]
    values = [
        (symbol, 0.1 + 0.2, text) for symbol in EDGE_CASE_SYMBOLS for text in texts
    ]
    initial_df, updates_df = (
        small_table(spark, records, schema)
        for records in (values, [("NA", None, None)])
    )
    table = TableFolder(spark, str(tmp_path), key=["symbol"], cluster_by="symbol")
    table.replace(to_csv_series(initial_df, "n"))
    table.add(to_csv_series(updates_df, "n"))
    table.compact()
    assert len(table.live_writes()) == 1
    expected_df = initial_df.filter("symbol <> 'NA'").union(updates_df)
    assert collect_sorted_tuples(
        parse_csv_series(table.read(), schema)
    ) == collect_sorted_tuples(expected_df)


def test_unpack_files_handles_edge_case_file_names(spark, tmp_path):
    schema = "file_name STRING, landed_at TIMESTAMP, body STRING"
    file_rows = [
        (f"{symbol}.json", START_TIME, f"\N{BOM}{symbol}\r\n")
        for symbol in EDGE_CASE_SYMBOLS
    ]
    file_rows += [
        ("A.gz", START_TIME, "plain"),
        ("é" * 100, START_TIME, "long"),
        (".keep", START_TIME, ""),
    ]
    files_df = small_table(spark, file_rows, schema)
    folder = unpack_files(files_df, str(tmp_path / "landing folder"))
    assert collect_sorted_tuples(
        read_folder(spark, folder), *files_df.columns
    ) == collect_sorted_tuples(files_df)
    with pytest.raises(FileExistsError):
        unpack_files(files_df, folder)
    with pytest.raises(PySparkException, match="not the name of a file"):
        unpack_files(
            small_table(spark, [("../outside", START_TIME, "")], schema),
            f"{tmp_path}/other",
        )
    assert not (tmp_path / "outside").exists()


def test_symbols_are_listed_from_folder_on_disk(spark, tmp_path):
    for name in ("AA.B.json", "AA.B.txt", "100%.csv"):
        Path(tmp_path, name).write_text("é", encoding="utf-8")
    summary_df = summarise_landed_files(read_folder(spark, str(tmp_path))).drop(
        "last_landed_at"
    )
    assert collect_sorted_tuples(summary_df) == [("100%", 1, 2), ("AA.B", 2, 4)]
