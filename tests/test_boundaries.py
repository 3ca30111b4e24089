"""Boundary tests for each rule, with hand-computed expected results. All data is synthetic."""

import datetime as dt
import json
from collections import defaultdict
from statistics import median

import pytest
from pytest import approx

from tests.compare import (
    assert_same_rows,
    by,
    collect_rows,
    run_sql_spec,
    collect_sorted_tuples,
)
from tests.markets import (
    START_TIME,
    call,
    day,
    document,
    landed,
    make_listing,
    month_ends,
    make_price_csv,
    make_quote,
    stored,
)
from valuesieve.models.eps_rise import evaluate_predictions
from valuesieve.plans import audits, landing, screens, statements, updates, valuation
from valuesieve.plans.market import composite_value_rank
from valuesieve.sources.table_folder import TableFolder
from valuesieve.workspace import small_table

END, FILED = "2020-12-31", "2021-01-30"


def make_passing_rows(symbol, first_row_id, **overrides):
    """Return two yearly rows. The second passes the value screen unless ``overrides`` make it fail."""
    prior_year_row = stored(first_row_id, symbol, "2019-12-31", eps=1.6)
    return [prior_year_row, stored(first_row_id + 1, symbol, END, **overrides)]


def make_quotes_around(symbol, date, closes):
    """Build quotes from closing prices keyed by day offset from ``date``."""
    return [
        make_quote(symbol, str(day(date) + dt.timedelta(offset)), close)
        for offset, close in closes.items()
    ]


def test_body_that_escapes_json_wrapper_is_malformed(spark, market):
    valid_body = json.dumps(document())
    suffixes = [
        ",null]} junk",
        ',null],"x":[1',
        f',{{}}],"sealed":[{{}},{valid_body}',
        ",{}]}",
        " \n",
    ]
    files = [
        landed(f"{n}.json", valid_body + suffix) for n, suffix in enumerate(suffixes)
    ]
    scan_results = collect_sorted_tuples(
        landing.scan_documents(spark, market(document_files=files))
    )
    assert [row[1] for row in scan_results] == ["malformed_json"] * 4 + ["ok"]


def test_refresh_plan_is_based_on_last_download(spark, market):
    def make_quarterly_row(row_id, symbol, period_end, **overrides):
        return stored(row_id, symbol, period_end, "quarterly", **overrides)

    def make_landed_file(symbol, date, body="{}"):
        return landed(f"{symbol}.json", body) | {
            "landed_at": dt.datetime.fromisoformat(date)
        }

    data_dir = market(
        stored_periods=[
            make_quarterly_row(1, "STALE", "2019-12-31"),
            make_quarterly_row(
                2, "LASTNULL", "2023-12-31", filing_date=day("2024-02-09")
            ),
            make_quarterly_row(3, "LASTNULL", "2024-03-31", filing_date=None),
            make_quarterly_row(4, "UNDATED", "2024-03-31", filing_date=None),
            make_quarterly_row(5, "EMPTY", "2024-03-31"),
            make_quarterly_row(6, "FRESH", "2024-03-31"),
        ],
        document_files=[
            make_landed_file("STALE", "2020-06-15"),
            make_landed_file("LASTNULL", "2024-06-01"),
            make_landed_file("UNDATED", "2024-07-29"),
            make_landed_file("EMPTY", "2024-08-15", body=""),
            make_landed_file("FRESH", "2024-07-30"),
        ],
    )
    plan_df = landing.plan_refreshes(spark, data_dir, today=day("2024-09-01"))
    assert collect_sorted_tuples(
        plan_df, "call_no", "symbol", "period_end", "expected_on"
    ) == [
        (1, "STALE", day("2020-06-30"), day("2020-07-30")),
        (2, "EMPTY", day("2024-06-30"), day("2024-07-30")),
        (3, "UNDATED", day("2024-06-30"), day("2024-07-30")),
        (4, "LASTNULL", day("2024-06-30"), day("2024-08-09")),
    ]


def test_portfolio_includes_halted_and_delisted_stocks(spark, market):
    symbols = ("TRADED", "HALTED", "DELISTED")
    exit_quotes = [
        make_quote("TRADED", "2021-03-31", 22.0),
        make_quote("HALTED", "2021-05-31", 12.0),
    ]
    data_dir = market(
        stored_periods=[
            row
            for n, symbol in enumerate(symbols)
            for row in make_passing_rows(symbol, 2 * n)
        ],
        daily_prices=[
            *(make_quote(symbol, "2021-02-26", 20.0) for symbol in symbols),
            *exit_quotes,
        ],
    )
    march_row = by("month_start", screens.screen_portfolio_returns(spark, data_dir))[
        day("2021-03-01")
    ]
    assert [march_row[name] for name in ("holdings", "halted", "delisted")] == [3, 1, 1]
    assert march_row["screen_return"] == approx((0.1 - 0.4 + 0) / 3)


def test_drift_audit_reports_changed_columns_and_missing_period(spark, market):
    data_dir = market(
        stored_periods=[stored(1, "A", END, currency_symbol="EUR", eps=3.0)],
        document_files=[
            landed("A.json", document()),
            landed("UNSTORED.json", document()),
        ],
    )
    assert collect_sorted_tuples(audits.audit_store_drift(spark, data_dir)) == [
        ("A", "quarterly", day(END), "not_stored", None),
        ("A", "yearly", day(END), "changed", "currency_symbol,eps"),
    ]


def test_roc_auc_distinguishes_close_probabilities(spark):
    rows = [
        (0.50001, False),
        (0.50002, True),
        (0.50002, False),
        (0.50003, True),
        (0.9, None),
    ]
    metrics_df = evaluate_predictions(
        small_table(spark, rows, "probability DOUBLE, eps_rose BOOLEAN")
    )
    assert collect_sorted_tuples(metrics_df, "row_count", "roc_auc") == [(4, 3.5 / 4)]


def test_forward_returns_use_days_1_to_10_and_355_to_365(spark, market):
    closes_by_symbol = {
        "A": {0: 1.0, 10: 10.0, 355: 20.0, 366: 1.0},
        "B": {1: 10.0, 2: 1.0, 364: 1.0, 365: 5.0},
        "C": {11: 10.0, 365: 20.0},
        "D": {1: 10.0, 354: 20.0},
    }
    data_dir = market(
        stored_periods=[
            stored(n, symbol, END) for n, symbol in enumerate(closes_by_symbol)
        ],
        daily_prices=[
            row
            for s, closes in closes_by_symbol.items()
            for row in make_quotes_around(s, FILED, closes)
        ],
    )
    actual = collect_sorted_tuples(screens.screen_forward_returns(spark, data_dir))
    assert actual == [(2021, False, 4, 2, 1, 1.25, 1.25)]


def test_rescreen_reports_all_four_movements_and_writes_refreshed_store(
    spark, market, tmp_path
):
    eps_changes = {
        "entered": (1.0, 2.0),
        "left": (2.0, 1.0),
        "stayed": (2.0, 2.0),
        "out": (1.0, 1.0),
    }
    tables = defaultdict(list, stored_periods=make_passing_rows("UNTOUCHED", 100))
    for n, (symbol, (old_eps, new_eps)) in enumerate(eps_changes.items()):
        tables["stored_periods"] += make_passing_rows(symbol, 2 * n, eps=old_eps)
        tables["document_responses"].append(
            call(n, symbol, document(years={END: {"eps": new_eps}}))
        )
        tables["daily_prices"].append(make_quote(symbol, END, 20.0))
    data_dir = market(**tables)
    movements_df = updates.refresh_and_rescreen(spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(movements_df, "symbol", "movement") == sorted(
        zip(eps_changes, eps_changes)
    )
    flags_df = screens.screen_flags(
        spark, data_dir, store=f"{tmp_path}/refreshed_periods"
    )
    assert collect_sorted_tuples(flags_df.filter("passes"), "symbol") == [
        ("UNTOUCHED",),
        ("entered",),
        ("stayed",),
    ]


def test_ttm_screen_requires_eight_quarters(spark, market):
    period_ends = month_ends(2019, 2020, (3, 6, 9, 12))
    rows = [
        stored(n, "A", end, "quarterly", eps=[0.4, 0.5][n // 4])
        for n, end in enumerate(period_ends)
    ]
    result_df = screens.screen_trailing_year(spark, market(stored_periods=rows))
    columns = ("period_end", "ttm_pe", "ttm_roe", "ttm_growth", "ttm_peg")
    assert collect_sorted_tuples(result_df, *columns) == [
        (day(END), 10, 0.5, approx(0.25), approx(0.4))
    ]


def test_funnel_sweep_and_scorecard_use_exclusive_thresholds(spark, market):
    entries = [(1, "A"), (1, "A"), (1, "B"), (1, "unknown"), (1, None), (2, None)]
    data_dir = market(
        stored_periods=make_passing_rows("A", 0)
        + make_passing_rows("B", 2, price=32.0),
        watchlists=[
            {"watchlist_id": watchlist_id, "symbol": symbol}
            for watchlist_id, symbol in entries
        ],
    )
    funnel = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(screens.screen_funnel(spark, data_dir))
    }
    assert funnel[2020, 2, "pb"] == (2, 0, 1, 1)
    assert funnel[2020, 9, "peg"] == (2, 0, 2, 1)
    assert funnel[2019, 8, "eps_growth"] == (2, 2, 0, 0)

    sweep_df = screens.screen_threshold_sweep(spark, data_dir)
    counts = {
        tuple(map(float, row[:3])): row[3] for row in collect_sorted_tuples(sweep_df)
    }
    threshold_sets = [
        (10, 4, 0),
        (15, 4, 0),
        (20, 2, 0),
        (20, 2.5, 0.15),
        (20, 2.5, 0.2),
    ]
    assert [counts[thresholds] for thresholds in threshold_sets] == [0, 1, 1, 2, 0]
    scorecards = collect_sorted_tuples(screens.watchlist_scorecard(spark, data_dir))
    assert scorecards == [(1, 3, 2, 1, 8.5, "A"), (2, 0, 0, 0, None, None)]


def test_passing_streak_ends_only_on_failing_day(spark, market):
    closes = {-1: 20.0, 0: 20.0, 40: 31.0, 41: 32.0, 42: 25.0}
    data_dir = market(
        stored_periods=make_passing_rows("A", 0),
        daily_prices=make_quotes_around("A", FILED, closes),
    )
    assert collect_sorted_tuples(screens.daily_screen_spells(spark, data_dir)) == [
        ("A", day(FILED), day("2021-03-11"), 2, 20, 31, False),
        ("A", day("2021-03-13"), day("2021-03-13"), 1, 25, 25, True),
    ]


def test_price_reaction_uses_ten_day_windows_excluding_filing_date(spark, market):
    in_window = {-10: 8.0, 0: 1.0, 1: 0.0, 10: 10.0}
    out_of_window = {-11: 8.0, 0: 1.0, 11: 10.0}
    data_dir = market(
        stored_periods=[
            stored(1, "A", END, "quarterly"),
            stored(2, "B", END, "quarterly"),
        ],
        daily_prices=make_quotes_around("A", FILED, in_window)
        + make_quotes_around("B", FILED, out_of_window),
    )
    actual = collect_sorted_tuples(valuation.filing_price_reaction(spark, data_dir))
    assert [row[3:6] for row in actual] == [(8, 10, 0.25), (None, None, None)]


def test_price_stats_use_91_day_quarters_and_365_day_years(spark, market):
    closes = {-365: 99.0, -364: 1.0, -91: 3.0, -90: 6.0, 0: 2.0, 1: 99.0}
    data_dir = market(
        stored_periods=[stored(1, "A", END, "quarterly"), stored(2, "A", END)],
        daily_prices=make_quotes_around("A", END, closes) * 2,
    )
    actual = collect_sorted_tuples(valuation.period_price_stats(spark, data_dir))
    assert [row[3:] for row in actual] == [(2, 2, 6, 4, 6, 2), (4, 1, 6, 3, 1, 2)]


def test_tied_stocks_share_rank_but_get_distinct_positions(spark, market):
    overrides = {
        "A": {},
        "B": {},
        "C": {"price": 30.0, "net_income": 20e6},
        "LOSS": {"eps": -1.0},
    }
    data_dir = market(
        stored_periods=[
            stored(n, s, END, **figures)
            for n, (s, figures) in enumerate(overrides.items())
        ],
        tickers=[make_listing(symbol) for symbol in overrides],
    )
    actual = collect_sorted_tuples(
        composite_value_rank(spark, data_dir), "place", "symbol", "pe_rank", "rank_sum"
    )
    assert actual == [(1, "A", 1, 4), (2, "B", 1, 4), (3, "C", 3, 7)]


def test_earnings_beat_streak_ends_on_met_estimate_and_ignores_missing_estimate(
    spark, market
):
    dates = month_ends(2019, 2020, (4, 8, 12))
    estimates = [1, None, 1, 2, 1, 3]
    history = {
        date: {
            "date": date,
            "epsActual": 2,
            "epsEstimate": estimate,
            "surprisePercent": n,
        }
        for n, (date, estimate) in enumerate(zip(dates, estimates, strict=True))
    }
    data_dir = market(
        document_files=[landed("A.json", {"Earnings": {"History": history}})]
    )
    assert collect_sorted_tuples(
        statements.earnings_surprise_record(spark, data_dir)
    ) == [("A", 5, 3, 1, 2, 3)]


def test_line_item_growth_handles_zero_base_negative_base_and_missing_year(
    spark, market
):
    amounts = {2015: 0, 2016: -4, 2017: 2, 2019: 8}
    body = document(
        years={
            f"{year}-12-31": {"total_liab": amount} for year, amount in amounts.items()
        }
    )
    growth_df = statements.line_item_growth(
        spark, market(document_files=[landed("A.json", body)])
    )
    actual = collect_sorted_tuples(
        growth_df.filter("line_item = 'totalLiab'"), "fiscal_year", "growth"
    )
    assert actual == [(2015, None), (2016, 0), (2017, -1.5), (2019, None)]


def test_download_audit_counts_failures_since_last_success(spark, market):
    responses = [call(1, "A", None, status=500), call(2, "A", "x")]
    responses += [call(3, "A", ""), call(4, "A", None, seconds=9, status=None)]
    responses += [call(5, "B", ""), call(6, "B", "x")]
    failures_df = audits.audit_failed_downloads(
        spark, market(price_responses=responses * 2)
    )
    assert collect_sorted_tuples(failures_df) == [
        ("prices", "A", 2, START_TIME, None, START_TIME)
    ]


def test_refresh_extends_fiscal_calendar_to_new_years(spark, market):
    updated_doc = document(["2024-06-30"], ["2024-03-31"], year_end="March")
    data_dir = market(
        document_files=[landed("A.json", document()), landed("B.json", document())],
        document_responses=[call(1, "A", updated_doc), call(2, "A", "<html>")],
    )
    matrix_df = updates.refresh_line_item_matrix(spark, data_dir).filter(
        "line_item = 'totalLiab'"
    )
    assert collect_sorted_tuples(
        matrix_df, "symbol", "fiscal_year", "q1", "fetch_id"
    ) == [
        ("A", 2024, None, 1),
        ("A", 2025, "60000000.00", 1),
        ("B", 2020, None, None),
    ]


def test_stock_split_back_adjusts_prices_by_median_ratio(spark, market, tmp_path):
    dates = [f"2020-01-0{n}" for n in range(1, 7)]
    data_dir = market(
        daily_prices=[make_quote("A", date, 100.0) for date in dates[:3]],
        price_files=[
            landed("A.csv", make_price_csv(dict(zip(dates[1:4], [40, 60, 50]))))
        ],
        price_responses=[
            call(2, "A", make_price_csv({dates[5]: 7, dates[0]: 0}, footer=True)),
            call(1, "A", make_price_csv({dates[3]: 5, dates[4]: 6}, footer=True)),
        ],
    )
    rebased_df = updates.rebase_price_history(spark, data_dir, str(tmp_path))
    expected = [(100, 5), (40, 4), (60, 6), (5, 5), (6, 6), (7, 7)]
    assert [row[2:] for row in collect_sorted_tuples(rebased_df)] == expected
    unlinked_df = TableFolder.open(spark, f"{tmp_path}/unlinked_downloads").read()
    assert collect_sorted_tuples(unlinked_df) == [
        ("A", 2, day(dates[5]), day(dates[5]))
    ]


@pytest.mark.parametrize("name", ["odd_market", "sample_market"])
def test_rebasing_matches_reference_implementation(spark, request, name):
    data_dir = request.getfixturevalue(name)
    downloads = defaultdict(dict)
    for row in run_sql_spec(data_dir, "price_lines"):
        if (row["adjusted_close"] or 0) > 0:
            sort_key = (
                () if row["fetch_id"] is None else (row["fetched_at"], row["fetch_id"])
            )
            closes = downloads[sort_key, row["symbol"]]
            closes[row["price_date"]] = max(
                row["adjusted_close"], closes.get(row["price_date"], 0)
            )
    histories = defaultdict(dict)
    for row in run_sql_spec(data_dir, "traded_days"):
        histories[row["symbol"]][row["price_date"]] = row["price"], row["price"]
    for (_, symbol), closes in sorted(downloads.items()):
        history = histories[symbol]
        factor = median(
            [closes[date] / history[date][1] for date in closes.keys() & history] or [1]
        )
        history |= {
            date: (quoted_price, price * factor)
            for date, (quoted_price, price) in history.items()
        }
        history |= {date: (close, close) for date, close in closes.items()}
    expected = [
        {
            "symbol": symbol,
            "price_date": date,
            "quoted_price": quoted_price,
            "price": price,
        }
        for symbol, history in histories.items()
        for date, (quoted_price, price) in history.items()
    ]
    assert_same_rows(
        collect_rows(updates.rebase_price_history(spark, data_dir)), expected
    )
