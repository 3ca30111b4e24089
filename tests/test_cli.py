"""Tests for the command-line interface."""

import json

import pytest

from tests.compare import collect_sorted_tuples
from tests.markets import document, landed, make_quote, stored
from valuesieve.cli import main
from valuesieve.jobs import all_jobs
from valuesieve.sources.table_folder import TableFolder


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_job_accepts_parameters_as_options_and_saves_result(spark, market, tmp_path):
    data_dir = market(document_files=[landed("A.json", document())])
    main(
        [
            "fiscal_calendar",
            "--data-dir",
            data_dir,
            "--last-year",
            "2021",
            "--out-dir",
            str(tmp_path),
        ]
    )
    assert TableFolder(spark, f"{tmp_path}/fiscal_calendar").read().count() == 9


def test_matrix_build_infers_calendar_range_and_prints_output_paths(
    spark, market, tmp_path, capsys
):
    data_dir = market(document_files=[landed("A.json", document(["2026-03-31"]))])
    main(
        [
            "build_line_item_matrix",
            "--data-dir",
            data_dir,
            "--out-dir",
            str(tmp_path),
            "--show",
            "0",
        ]
    )
    output_paths = dict(
        line.split(": ") for line in capsys.readouterr().out.splitlines()
    )
    assert (
        spark.read.parquet(output_paths["line_item_matrix"])
        .filter("fiscal_year = 2026")
        .count()
        == 16
    )


@pytest.mark.parametrize(("match", "finds_dear"), [("all", False), ("any", True)])
def test_screen_by_applies_custom_criteria(spark, market, capsys, match, finds_dear):
    rows = [
        stored(1, "CHEAP", "2020-12-31"),
        stored(2, "DEAR", "2020-12-31", price=90.0),
    ]
    filter_args = [
        "--where",
        "pe",
        "<",
        "15",
        "--where",
        "roe",
        ">",
        "-0.1",
        "--match",
        match,
    ]
    main(["screen_by", "--data-dir", market(stored_periods=rows), *filter_args])
    stdout = capsys.readouterr().out
    assert "CHEAP" in stdout and ("DEAR" in stdout) == finds_dear


def test_invalid_criterion_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["screen_by", "--data-dir", "unused", "--where", "pe", "~", "1"])
    assert "Unknown comparison" in capsys.readouterr().err


def test_unknown_metric_error_includes_metric_name(spark, empty_market):
    with pytest.raises(ValueError, match=r"Unknown metrics \['PE'\]"):
        main(["screen_by", "--data-dir", empty_market, "--where", "PE", "<", "1"])


def test_vendor_ticker_csv_columns_are_resolved_by_header(spark, tmp_path):
    lines = [
        "Name,Type,Code",
        '"A, ""B""\nC",Common Stock,NA',
        "D,Common Stock,007",
        "E,ETF,F",
    ]
    (tmp_path / "list.csv").write_bytes("\r\n".join(lines).encode())
    main(
        [
            "store_ticker_list",
            "--csv-path",
            f"{tmp_path}/list.csv",
            "--out-dir",
            str(tmp_path),
        ]
    )
    assert collect_sorted_tuples(TableFolder(spark, f"{tmp_path}/universe").read()) == [
        ("007", 1),
        ("NA", 1),
    ]


def test_build_prints_report_and_item_screen_accepts_custom_filters(
    spark, market, tmp_path, capsys
):
    data_dir = market(
        document_files=[landed("A.json", document())],
        daily_prices=[make_quote("A", None, 1)],
    )
    main(["screen_line_items", "--data-dir", data_dir, "--out-dir", str(tmp_path)])
    assert '"documents_read": 1' in capsys.readouterr().out
    debt_ratio_args = "Balance_Sheet totalLiab Balance_Sheet totalAssets > -0.5".split()
    main(
        [
            "screen_item_store",
            "--store-path",
            f"{tmp_path}/item_store",
            "--item",
            *debt_ratio_args,
        ]
    )
    assert capsys.readouterr().out.count("0.428571") == 2
