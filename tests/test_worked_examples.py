"""Tests that check jobs against hand-calculated results on small synthetic datasets."""

import math

import pytest

from tests.compare import collect_sorted_tuples
from tests.markets import (
    call,
    day,
    document,
    landed,
    make_listing,
    month_ends,
    make_quote,
    stored,
)
from valuesieve.plans import audits, builds, statements, valuation
from valuesieve.plans.market import peer_groups, rank_by_similarity
from valuesieve.streaming.calls import stream_download_budget
from valuesieve.streaming.prices import stream_latest_valuation

PERIOD_END = "2020-12-31"


def make_companies_at_prices(prices):
    """Build rows for companies that differ only in price, which affects five of nine metrics."""
    return [
        stored(
            2 * index + year_offset,
            symbol,
            f"{2019 + year_offset}-12-31",
            eps=eps,
            price=price,
        )
        for index, (symbol, price) in enumerate(prices.items())
        for year_offset, eps in enumerate([1.6, 2.0])
    ]


def test_ranks_by_similarity_to_largest_passing_stock(spark, market):
    data_dir = market(
        stored_periods=make_companies_at_prices(
            {"A": 12, "B": 24, "C": 18, "D": 24, "X": 99}
        )
    )
    actual = collect_sorted_tuples(
        rank_by_similarity(spark, data_dir),
        "place",
        "symbol",
        "anchor_symbol",
        "distance",
    )
    assert [row[:3] for row in actual] == [
        (n, symbol, "B") for n, symbol in enumerate("BDCA", 1)
    ]
    # C's scaled distance is 1/2 in the four metrics that increase with price and 1/3 in yield.
    expected_distances = [0, 0, math.sqrt(4 / 4 + 1 / 9), math.sqrt(5)]
    assert [row[3] for row in actual] == pytest.approx(expected_distances)


def test_only_mutual_peers_form_groups(spark, market):
    prices = [12.0, 12.1, 12.2, 12.3, 20.0, 30.0, 30.1, 30.2, 30.3]
    data_dir = market(
        stored_periods=make_companies_at_prices(
            dict(zip("ABCDMWXYZ", prices, strict=True))
        )
    )
    low_price_rows, high_price_rows = (
        [(symbol, group[0], 4, 3) for symbol in group] for group in ("ABCD", "WXYZ")
    )
    assert collect_sorted_tuples(peer_groups(spark, data_dir)) == [
        *low_price_rows,
        ("M", "M", 1, 0),
        *high_price_rows,
    ]


def test_reports_first_skip_reason_and_coverage_per_symbol(spark, market):
    bodies = {
        "OK": document(),
        "CUT": "{",
        "BARE": "{}",
        "MAY": document(year_end="may"),
    }
    data_dir = market(
        tickers=[
            make_listing("OK"),
            make_listing("ABSENT"),
            make_listing("ABSENT"),
            make_listing("CUT", "ETF"),
        ],
        document_files=[
            landed(f"{symbol}.json", body) for symbol, body in bodies.items()
        ]
        + [landed("UNPRICED.json", "{}"), landed("EMPTY.json", "")],
        daily_prices=[
            make_quote("OK", PERIOD_END, 1.0),
            make_quote("OK", PERIOD_END, 2.0),
        ]
        + [make_quote(symbol, None, None) for symbol in ("BARE", "MAY")],
        stored_periods=[stored(1, "OK", PERIOD_END), stored(2, "OK", PERIOD_END)],
    )
    assert collect_sorted_tuples(builds.quarantine_symbols(spark, data_dir)) == [
        ("ABSENT", "missing_document", True),
        ("BARE", "missing_section", False),
        ("CUT", "malformed_json", False),
        ("EMPTY", "missing_document", False),
        ("MAY", "bad_fiscal_year_end", False),
        ("UNPRICED", "missing_prices", False),
    ]
    no_coverage = (0, None, 0, None)
    assert collect_sorted_tuples(audits.symbol_coverage(spark, data_dir)) == [
        ("ABSENT", True, True, False, *no_coverage, False),
        ("BARE", False, False, True, *no_coverage, True),
        ("CUT", True, False, True, *no_coverage, True),
        ("EMPTY", False, False, False, *no_coverage, False),
        ("MAY", False, False, True, *no_coverage, True),
        ("OK", True, True, True, 1, day(PERIOD_END), 1, day(PERIOD_END), False),
        ("UNPRICED", False, False, True, *no_coverage, True),
    ]


def test_computes_eps_growth_from_statements(spark, market):
    income_and_shares = [
        (10.0, 5.0),
        (-15.0, 5.0),
        (None, 0.0),
        (None, 5.0),
        (5.0, 5.0),
    ]
    rows = [
        stored(
            n,
            "A",
            f"201{n}-12-31",
            net_income=income,
            common_stock_shares_outstanding=shares,
        )
        for n, (income, shares) in enumerate(income_and_shares)
    ]
    result_df = valuation.computed_eps_growth(spark, market(stored_periods=rows))
    expected = [
        (2, None, None),
        (-3, 2, -2.5),
        (0, -3, -1),
        (None, 0, 0),
        (1, None, None),
    ]
    assert [row[-3:] for row in collect_sorted_tuples(result_df)] == expected


def test_flatten_earnings_preserves_reported_values(spark, market):
    earnings = {
        "epsActual": "1.5",
        "epsEstimate": 2,
        "epsDifference": 9,
        "surprisePercent": "N/A",
    }
    history = {
        "k": {"date": PERIOD_END, **earnings},
        PERIOD_END: {"date": "0000-00-00"},
        "no record": 5,
    }
    body = {
        "Earnings": {
            "History": history,
            "Annual": {PERIOD_END: {"date": PERIOD_END, "epsActual": -0.5}},
        }
    }
    data_dir = market(document_files=[landed("A.json", body)])
    assert collect_sorted_tuples(statements.flatten_earnings(spark, data_dir)) == [
        ("A", "quarterly", PERIOD_END, None, None, None, None, None),
        ("A", "quarterly", "k", day(PERIOD_END), 1.5, 2, 9, None),
        ("A", "yearly", PERIOD_END, day(PERIOD_END), -0.5, None, None, None),
    ]


def test_reconciliation_sums_flows_and_uses_year_end_balances(spark, market):
    annual_amounts = {
        "net_income": 40e6 + 1,
        "dividends_paid": 5e6,
        "total_assets": 140e6 - 2,
    }
    body = document(month_ends(2020, 2020, [3, 6, 9, 12]), {PERIOD_END: annual_amounts})
    data_dir = market(document_files=[landed("A.json", body)])
    assert collect_sorted_tuples(
        audits.reconcile_quarters_to_year(spark, data_dir)
    ) == [
        ("A", "Balance_Sheet", 2020, "totalAssets", 140e6, 140e6 - 2, -2),
        ("A", "Cash_Flow", 2020, "dividendsPaid", 4e6, 5e6, 1e6),
    ]


def test_valuation_uses_latest_traded_price_and_latest_year(spark, market):
    closes = [
        ("2021-01-04", 30.0),
        ("2021-01-04", 32.0),
        (PERIOD_END, 90.0),
        ("2021-01-05", 0.0),
    ]
    data_dir = market(
        daily_prices=[
            *(make_quote("A", *close) for close in closes),
            make_quote("B", PERIOD_END, 5.0),
        ],
        stored_periods=[
            stored(1, "A", PERIOD_END),
            stored(2, "A", "2019-12-31", eps=1.0),
        ],
    )
    assert collect_sorted_tuples(stream_latest_valuation(spark, data_dir)) == [
        ("A", day("2021-01-04"), 32, day(PERIOD_END), 160e6, 16, 2),
        ("B", day(PERIOD_END), 5, None, None, None, None),
    ]


def test_daily_budget_counts_each_call_once(spark, market):
    data_dir = market(
        document_responses=[call(1, "A", "x")] * 3
        + [call(2, "A", "x", 86_399, status=None)],
        price_responses=[call(1, "A", ""), call(2, "A", "x", 86_400)],
    )
    assert collect_sorted_tuples(stream_download_budget(spark, data_dir)) == [
        (day("2024-07-01"), 2, 1, 2, 149_997),
        (day("2024-07-02"), 0, 1, 0, 149_999),
    ]
