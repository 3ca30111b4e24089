"""Tests for job outputs and rerun behaviour.

The malformed files and responses are synthetic test data.
"""

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import (
    assert_same_rows,
    by,
    collect_rows,
    run_sql_spec,
    collect_sorted_tuples,
)
from tests.markets import (
    call,
    day,
    document,
    landed,
    make_price_csv,
    make_quote,
    stored,
)
from valuesieve.columns import FUNDAMENTALS_COLUMNS
from valuesieve.plans import builds, landing, publishing, screens, updates
from valuesieve.plans.resumable import ResumableBuild, resume_stopped_build
from valuesieve.sources.table_folder import TableFolder
from valuesieve.sources.tables import read_documents, read_table
from valuesieve.workspace import materialize

PERIOD_END = "2020-12-31"


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def written(spark, out):
    return lambda table_name: TableFolder.open(spark, f"{out}/{table_name}")


def test_rejected_symbols_are_recorded_without_failing_build(
    spark, market, out, written
):
    bodies = {
        "GOOD": document(),
        "EMPTY": "",
        "CUT": json.dumps(document())[:99],
        "HOLLOW": document(years=()),
        "MONTH": document(year_end="Smarch"),
        "UNPRICED": document(years=()),
    }
    data_dir = market(
        document_files=[
            landed(f"{symbol}.json", body) for symbol, body in bodies.items()
        ],
        daily_prices=[
            make_quote(symbol, None, None) for symbol in ("GOOD", "HOLLOW", "MONTH")
        ],
        watchlists=[
            {"watchlist_id": 1, "symbol": symbol} for symbol in ("GOOD", "good", "CUT")
        ],
    )
    fundamentals_df = builds.build_fundamentals(spark, data_dir, out)
    assert (
        collect_sorted_tuples(fundamentals_df, "symbol", "price")
        == [("GOOD", None)] * 2
    )
    assert collect_sorted_tuples(written("build_rejects").read()) == [
        ("CUT", "malformed_json"),
        ("EMPTY", "missing_document"),
        ("HOLLOW", "missing_section"),
        ("MONTH", "bad_fiscal_year_end"),
        ("UNPRICED", "missing_prices"),
    ]
    builds.build_watchlist_fundamentals(spark, data_dir, out)
    rejects = collect_sorted_tuples(written("watchlist_rejects").read())
    assert rejects == [("CUT", "malformed_json"), ("good", "missing_document")]


def test_folder_export_overwrites_previous_export(spark, tmp_path, out, written):
    files = {
        "documents/NA.json": json.dumps(document()),
        "documents/007.json": json.dumps(document()),
        "documents/NA.json.bak": "stray",
        "prices/NA.csv": make_price_csv({PERIOD_END: 0.1 + 0.2}),
        "prices/007.csv": "Adjusted_close,Date\r\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)

    def run_export():
        builds.export_folders(
            spark, str(tmp_path / "documents"), str(tmp_path / "prices"), out
        )
        (folder,) = written("fundamentals_csv").live_writes()
        readers = (
            csv.DictReader(f.read_text().splitlines())
            for f in Path(folder).glob("*.csv")
        )
        return sorted(
            (row["symbol"], row["price"]) for reader in readers for row in reader
        )

    assert run_export() == [("007", "")] * 2 + [("NA", "0.30000000000000004")] * 2
    (tmp_path / "prices/NA.csv").write_text("Date,Close")
    assert run_export() == [("007", "")] * 2
    assert collect_sorted_tuples(written("export_rejects").read()) == [
        ("NA", "missing_prices")
    ]


def test_wide_table_resolves_column_name_collisions(spark, market, out, written):
    doc_a, doc_b = document(), document()
    balance_items = {
        "inventory": "1",
        "price": "2",
        "a.b": "3",
        "a b": "4",
        "netIncome": "5",
        "write": 8,
    }
    doc_a["Financials"]["Balance_Sheet"]["yearly"][PERIOD_END].update(balance_items)
    doc_b["Financials"]["Cash_Flow"]["yearly"][PERIOD_END].update(
        inventory="6", INVENTORY_CF="7"
    )
    data_dir = market(
        document_files=[landed("A.json", doc_a), landed("B.json", doc_b)],
        daily_prices=[
            make_quote("A", PERIOD_END, 20.0),
            make_quote("B", PERIOD_END, 20.0),
        ],
    )
    wide_df = builds.build_wide_fundamentals(spark, data_dir, out)
    assert len({name.lower() for name in wide_df.columns}) == len(wide_df.columns)
    yearly_rows = by("symbol", wide_df.filter("frequency = 'yearly'"))
    columns = {
        (statement, item): name
        for statement, item, name in collect_sorted_tuples(
            written("wide_columns").read()
        )
    }
    assert [
        yearly_rows["A"][columns["Balance_Sheet", item]] for item in balance_items
    ] == [1, 2, 3, 4, 5, 8]
    assert [
        yearly_rows["B"][columns["Cash_Flow", item]]
        for item in ("inventory", "INVENTORY_CF")
    ] == [6, 7]
    assert [yearly_rows["A"][name] for name in ("price", "netIncome")] == [20, 10e6]
    assert yearly_rows["B"]["inventory_bs"] is None


def test_wide_table_has_one_column_per_item_at_high_cardinality(spark, market):
    doc = document()
    extra_items = {f"item{n}": n for n in range(1100)}
    doc["Financials"]["Balance_Sheet"]["yearly"][PERIOD_END].update(extra_items)
    data_dir = market(
        document_files=[landed("A.json", doc)],
        daily_prices=[make_quote("A", PERIOD_END, 20.0)],
    )
    yearly_row = by("frequency", builds.build_wide_fundamentals(spark, data_dir))[
        "yearly"
    ]
    assert yearly_row.items() >= (extra_items | {"totalAssets": 140e6}).items()
    assert len(yearly_row) == len(FUNDAMENTALS_COLUMNS) + 15 + 1100


def test_wide_table_includes_fundamentals(spark, odd_market):
    wide_df = builds.build_wide_fundamentals(spark, odd_market)
    expected = run_sql_spec(odd_market, "build_fundamentals")
    expected = [
        row | {"currency_symbol": row["currency_symbol"] or None} for row in expected
    ]
    assert_same_rows(collect_rows(wide_df.select(*FUNDAMENTALS_COLUMNS)), expected)
    assert wide_df.filter(
        "NOT (totalAssets <=> total_assets AND netIncome <=> net_income)"
    ).isEmpty()


def test_resumed_build_matches_uninterrupted_build(spark, odd_market):
    progress_df = resume_stopped_build(spark, odd_market)
    assert collect_sorted_tuples(progress_df.select("run_no").distinct()) == [
        (1,),
        (2,),
    ]
    assert_same_rows(
        collect_rows(progress_df.drop("run_no")),
        run_sql_spec(odd_market, "build_outcomes"),
    )


def test_rows_from_wave_that_failed_before_ledger_commit_are_ignored(
    spark, odd_market, out
):
    inputs = read_documents(spark, odd_market), read_table(
        spark, odd_market, "daily_prices"
    )
    initial_build = ResumableBuild(spark, out, waves=3)
    initial_build.run(*inputs, max_waves=1)
    committed_entries = collect_sorted_tuples(
        initial_build.ledger.read(), "symbol", "attempt"
    )

    original_add = TableFolder.add

    def fail_on_ledger_write(table, df):
        if table == initial_build.ledger:
            raise InterruptedError
        return original_add(table, df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableFolder, "add", fail_on_ledger_write)
        initial_build.run(*inputs)
    assert initial_build.rows.read().count() > initial_build.fundamentals().count()

    resumed_build = ResumableBuild(spark, out, waves=1)
    resumed_build.run(*inputs)
    assert (
        collect_sorted_tuples(
            resumed_build.ledger.read().filter("run_no = 1"), "symbol", "attempt"
        )
        == committed_entries
    )
    assert_same_rows(
        collect_rows(resumed_build.fundamentals()),
        run_sql_spec(odd_market, "build_fundamentals"),
    )


def test_updates_append_only_new_symbols(spark, market, out, written):
    def run_update(*symbols):
        data_dir = market(
            stored_periods=[stored(41, "OLD", "2019-12-31")],
            document_files=[landed(f"{symbol}.json", document()) for symbol in symbols],
            daily_prices=[make_quote(symbol, PERIOD_END, 20.0) for symbol in symbols],
        )
        return collect_sorted_tuples(
            updates.update_store(spark, data_dir, out), "symbol", "origin", "copies"
        )

    existing_rows = [("OLD", "stored", 1)]
    a_rows = [("A", "built", 1)] * 2
    b_rows = [("B", "built", 1)] * 2
    assert run_update("OLD", "A") == a_rows + existing_rows
    assert run_update("OLD", "A", "B") == a_rows + b_rows + existing_rows
    assert len(written("stored_periods").live_writes()) == 3
    rows_by_id = by("row_id", written("stored_periods").read())
    assert [rows_by_id[row_id]["symbol"] for row_id in sorted(rows_by_id)] == [
        "OLD",
        "A",
        "A",
        "B",
        "B",
    ]
    assert collect_sorted_tuples(screens.screen_flags(spark, out), "symbol") == [
        ("A",),
        ("B",),
        ("OLD",),
    ]


@pytest.mark.parametrize(
    ("job", "changed"),
    [
        (updates.merge_price_updates, "outcome <> 'kept'"),
        (updates.upsert_refreshed_periods, "outcome = 'inserted'"),
        (updates.reprice_store, "outcome = 'repriced'"),
    ],
)
def test_merge_is_idempotent(spark, odd_market, out, job, changed):
    first_df, second_df = (
        job(spark, odd_market, out).drop("old_price") for _ in range(2)
    )
    assert not first_df.filter(changed).isEmpty()
    assert second_df.filter(changed).isEmpty()
    assert_same_rows(
        collect_rows(second_df.drop("outcome")), collect_rows(first_df.drop("outcome"))
    )


def test_landing_replaces_only_downloaded_symbols(spark, market, out, written):
    first_dir = market(
        document_files=[landed("A.json", "landed"), landed("C.json", "")],
        document_responses=[call(1, "B", "first")],
        price_responses=[
            call(
                1, "A", make_price_csv({"2020-01-02": 1, "2020-01-03": 2}, footer=True)
            ),
            call(2, "B", make_price_csv({"2020-01-02": 3}, footer=True)),
        ],
    )
    second_dir = market(
        document_responses=[
            call(2, "A", "é\r\n"),
            call(3, "B", ""),
            call(4, "B", "x", status=500),
        ],
        price_responses=[
            call(3, "A", make_price_csv({"2020-01-03": 4, "never": 5}, footer=True)),
            call(4, "B", "<html>"),
            call(5, "B", None, status=None),
        ],
    )
    for data_dir in (first_dir, second_dir):
        documents_df = landing.land_documents(spark, data_dir, out)
        prices_df = landing.land_prices(spark, data_dir, out)

    assert collect_sorted_tuples(documents_df.drop("body_sha256")) == [
        ("A", 2, 4),
        ("B", 1, 5),
        ("C", None, 0),
    ]
    failed_calls_df = written("failed_document_calls").read()
    assert collect_sorted_tuples(failed_calls_df, "fetch_id", "reason") == [
        (3, "empty_body"),
        (4, "http_error"),
    ]
    assert collect_sorted_tuples(prices_df) == [
        ("A", day("2020-01-03"), 4.0),
        ("B", day("2020-01-02"), 3.0),
    ]
    assert collect_sorted_tuples(
        written("price_response_rejects").read(), "fetch_id", "reason", "line"
    ) == [
        (3, "bad_date", "never,1,5"),
        (4, "missing_columns", None),
        (5, "no_answer", None),
    ]


@pytest.mark.parametrize(
    ("job", "table", "prefix", "date"),
    [
        (publishing.publish_price_store, "price_store", "price", "price_date"),
        (
            publishing.publish_fundamentals_store,
            "fundamentals_store",
            "period",
            "period_end",
        ),
    ],
)
def test_published_files_are_sorted_by_symbol_and_date_desc(
    spark, odd_market, out, written, job, table, prefix, date
):
    assert collect_sorted_tuples(job(spark, odd_market, out)) == collect_sorted_tuples(
        job(spark, odd_market, out)
    )
    (folder,) = written(table).live_writes()
    files = list(Path(folder).glob(f"{prefix}_year=2021/{prefix}_quarter=*/*.parquet"))
    assert len(files) >= 4
    for file in files:
        sort_keys = [
            (row["symbol"], -row[date].toordinal())
            for row in pq.read_table(file).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "job",
    [
        landing.land_documents,
        landing.land_prices,
        updates.merge_price_updates,
        updates.upsert_refreshed_periods,
        updates.refresh_line_item_matrix,
    ],
)
def test_stale_response_in_later_run_is_ignored(spark, market, out, job):
    def run_job(fetch_id):
        body = document(years={PERIOD_END: {"net_income": fetch_id}})
        data_dir = market(
            document_responses=[call(fetch_id, "A", body)],
            price_responses=[
                call(fetch_id, "A", make_price_csv({PERIOD_END: fetch_id}, footer=True))
            ],
            price_files=[landed("A.csv", make_price_csv({PERIOD_END: 5}))],
        )
        return collect_sorted_tuples(job(spark, data_dir, out))

    initial_rows = run_job(9)
    assert initial_rows == run_job(1) != run_job(10)


def test_downstream_jobs_read_merged_prices(spark, market):
    data_dir = market(
        document_files=[landed("A.json", document())],
        daily_prices=[make_quote("A", PERIOD_END, 20.0)],
        price_files=[landed("A.csv", make_price_csv({PERIOD_END: 5}))],
    )
    updates.merge_price_updates(spark, data_dir, data_dir)
    assert collect_sorted_tuples(
        builds.build_fundamentals(spark, data_dir), "price"
    ) == [(5,), (5,)]


def test_small_price_update_reads_only_affected_partitions(
    spark, sample_market, out, written
):
    updates.merge_price_updates(spark, sample_market, out)
    day_prices_df = written("day_prices").read()
    update_df = materialize(day_prices_df.filter("price_date = '2020-06-01'").limit(1))
    # Corrupt all other quarters so that the read fails unless their partitions are pruned.
    for file in Path(out, "day_prices").rglob("*.parquet"):
        if "price_year=2020/price_quarter=2" not in str(file):
            file.write_text("corrupted")
    assert collect_rows(
        updates.select_days_to_update(day_prices_df, update_df)
    ) == collect_rows(update_df)


def test_invalid_saved_screens_are_recorded(spark, market, out, written):
    valid_criterion = {"metric": "pe", "comparison": "<=", "threshold": 10.0}
    screens_by_reason = {
        None: ("all", [valid_criterion, valid_criterion]),
        "unknown_match_mode": ("most", [valid_criterion]),
        "no_criteria": ("any", []),
        "unknown_metric": (
            "any",
            [valid_criterion, valid_criterion | {"metric": "PE"}],
        ),
        "unknown_comparison": ("any", [valid_criterion | {"comparison": "="}]),
        "bad_threshold": ("any", [valid_criterion | {"threshold": None}]),
    }
    data_dir = market(
        stored_periods=[stored(1, "A", PERIOD_END)],
        saved_screens=[
            {"screen_id": screen_id, "match_mode": mode, "criteria": criteria}
            for screen_id, (mode, criteria) in enumerate(screens_by_reason.values())
        ],
    )
    assert collect_sorted_tuples(screens.screen_selected(spark, data_dir, out)) == [
        (0, "A", day(PERIOD_END), 2)
    ]
    invalid_screens = collect_sorted_tuples(
        written("invalid_screens").read(), "screen_id", "reason"
    )
    assert invalid_screens == list(enumerate(screens_by_reason))[1:]


def test_download_plan_respects_call_budget(spark, odd_market):
    expected = [
        row for row in run_sql_spec(odd_market, "plan_downloads") if row["call_no"] <= 5
    ]
    assert_same_rows(
        collect_rows(landing.plan_downloads(spark, odd_market, budget=5)), expected
    )
