"""Tests for jobs that read user-supplied folders. Companies and invalid files are synthetic."""

import json

import pytest

from tests.compare import by, collect_sorted_tuples
from tests.markets import day, document, make_price_csv
from valuesieve.plans import builds, folder_runs, landing, screens
from valuesieve.sources.folders import read_symbol_files
from valuesieve.sources.outputs import Outputs
from valuesieve.sources.price_text import split_price_files, price_rejects
from valuesieve.sources.table_folder import TableFolder
from valuesieve.sources.tables import read_table, select_symbol_files

PERIOD_END = "2020-12-31"
PASSING_DOCUMENT_JSON = json.dumps(
    document(years={PERIOD_END: {}, "2019-12-31": {"eps": 1.6}})
)


@pytest.fixture
def paths(tmp_path, land):
    codes = ("_U", "_U", "LATE", "EMPTY")
    land(
        {
            "list.csv": "Code,Type\n"
            + "".join(f"{code},Common Stock\n" for code in codes),
            "documents/_U.json": PASSING_DOCUMENT_JSON,
            "documents/A%41.json": PASSING_DOCUMENT_JSON,
            "documents/EMPTY.json": "",
            "documents/.keep": "",
            "prices/_U.csv": make_price_csv({PERIOD_END: 20}),
            "prices/A%41.csv": make_price_csv({PERIOD_END: 20}),
            "prices/BLANK.csv": "",
        }
    )
    return [str(tmp_path / name) for name in ("documents", "prices", "list.csv")]


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: collect_sorted_tuples(
        TableFolder.open(spark, f"{tmp_path}/out/{name}").read()
    )


def test_export_preserves_symbol_names_and_reports_empty_files(
    spark, tmp_path, paths, written
):
    exported_df = builds.export_folders(spark, *paths[:2], f"{tmp_path}/out")
    assert set(collect_sorted_tuples(exported_df, "symbol")) == {("A%41",), ("_U",)}
    assert written("export_rejects") == [
        (symbol, "missing_document") for symbol in ("BLANK", "EMPTY")
    ]


@pytest.mark.parametrize(
    ("job", "table", "suffix", "rejects"),
    [
        (builds.export_fundamentals_csv, "document_files", ".json", "export_rejects"),
        (landing.scan_price_files, "price_files", ".csv", "price_file_rejects"),
    ],
)
def test_all_empty_files_are_rejected(
    spark, large_market, tmp_path, written, job, table, suffix, rejects
):
    job(spark, large_market, f"{tmp_path}/out")
    empty_files = collect_sorted_tuples(
        select_symbol_files(
            read_table(spark, large_market, table).filter("body = ''"), suffix
        )
    )
    assert (
        set() < {row[0] for row in empty_files} <= {row[0] for row in written(rejects)}
    )


def test_downstream_jobs_can_read_packed_folders(spark, tmp_path, paths, written):
    out_dir = f"{tmp_path}/out"
    for _ in range(2):
        packed_files = by("file_name", folder_runs.pack_folders(spark, *paths, out_dir))
    assert len(packed_files) == 7
    assert [
        packed_files[name]["listings"] for name in ("_U.csv", "A%41.json", ".keep")
    ] == [2, 0, 0]
    verdicts = collect_sorted_tuples(
        landing.scan_documents(spark, out_dir), "symbol", "verdict"
    )
    assert verdicts == [("A%41", "ok"), ("EMPTY", "missing_document"), ("_U", "ok")]
    landing.scan_price_files(spark, out_dir, out_dir)
    assert written("price_file_rejects") == [("BLANK", "missing_columns", None, None)]


def test_incremental_update_adds_new_company_to_screens(
    spark, tmp_path, paths, land, written
):
    out_dir = f"{tmp_path}/out"

    def run_update():
        passing_df = folder_runs.update_and_screen(
            spark, *paths, f"{out_dir}/stored_periods", out_dir
        )
        return collect_sorted_tuples(
            passing_df, "symbol", "period_end", "origin", "is_latest"
        )

    assert run_update() == [("_U", day(PERIOD_END), "built", True)]
    expected_missing = [
        (kind, code) for kind in ("documents", "prices") for code in ("EMPTY", "LATE")
    ]
    assert written("missing_stocks") == expected_missing
    initial_periods = written("stored_periods")

    land(
        {
            "documents/LATE.json": PASSING_DOCUMENT_JSON,
            "prices/LATE.csv": make_price_csv({PERIOD_END: 20}),
        }
    )
    assert [symbol for symbol, *_ in run_update()] == ["LATE", "_U"]
    assert written("stored_periods")[:-3] == initial_periods
    assert [symbol for symbol, _ in written("update_rejects")] == ["BLANK", "EMPTY"]
    assert ("LATE",) in collect_sorted_tuples(
        screens.screen_flags(spark, out_dir).filter("passes"), "symbol"
    )


@pytest.fixture
def broken_links(tmp_path, land):
    land(
        {
            "documents/P.json": PASSING_DOCUMENT_JSON,
            "prices/D.csv": make_price_csv({PERIOD_END: 20}),
        }
    )
    for name in ("documents/D.json", "prices/P.csv"):
        (tmp_path / name).symlink_to(tmp_path / "nowhere")
    return {("D", "unreadable_document"), ("P", "unreadable_prices")}


def test_unreadable_file_rejects_only_affected_symbol(
    spark, tmp_path, paths, written, broken_links
):
    out_dir = f"{tmp_path}/out"
    exported_df = builds.export_folders(spark, *paths[:2], out_dir)
    assert set(collect_sorted_tuples(exported_df, "symbol")) == {("A%41",), ("_U",)}
    assert broken_links < set(written("export_rejects"))
    assert Outputs(spark, out_dir).last_report() == {
        "table": "fundamentals_csv",
        "documents_read": 4,
        "symbols_built": 2,
        "symbols_skipped": 4,
        "rows_built": 6,
        "rows_priced": 4,
    }
    passing_df = folder_runs.update_and_screen(
        spark, *paths, f"{out_dir}/stored_periods", out_dir
    )
    assert collect_sorted_tuples(passing_df, "symbol") == [("_U",)]
    assert broken_links < set(written("update_rejects"))


def test_unreadable_files_are_neither_packed_nor_scanned(
    spark, tmp_path, paths, written, broken_links
):
    packed_files = by(
        "file_name", folder_runs.pack_folders(spark, *paths, f"{tmp_path}/out")
    )
    assert len(packed_files) == 9 and {"D.csv", "P.json"} < set(packed_files)
    unreadable_files = [row[:2] for row in written("unreadable_files")]
    assert unreadable_files == [("documents", "D.json"), ("prices", "P.csv")]
    lines_df = split_price_files(read_symbol_files(spark, paths[1], ".csv"))
    assert ("P", "unreadable_prices") in collect_sorted_tuples(
        price_rejects(lines_df), "symbol", "reason"
    )
