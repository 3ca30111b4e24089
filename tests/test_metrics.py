"""Tests for prices, ratios, growth and screens against hand-calculated values."""

import datetime as dt
import math

import pytest

from tests.compare import by, collect_rows, collect_sorted_tuples
from tests.markets import (
    day,
    document,
    landed,
    make_listing,
    month_ends,
    make_quote,
    stored,
)
from valuesieve.functions import ratios
from valuesieve.operators.metrics import with_eps_growth
from valuesieve.plans import audits, builds, screens, statements, valuation
from valuesieve.sources.tables import read_table


def make_history_rows(frequency, first_year, column, values, symbol="A"):
    period_ends = month_ends(
        first_year, first_year + 20, [12] if frequency == "yearly" else [3, 6, 9, 12]
    )
    return [
        stored(row_id, symbol, period_end, frequency, **{"price": 30.0, column: value})
        for row_id, (period_end, value) in enumerate(zip(period_ends, values))
    ]


def test_value_screen_returns_all_ratios_for_passing_company(spark, market):
    doc = document(years={"2019-12-31": {"eps": 1.6}, "2020-12-31": {}})
    data_dir = market(
        tickers=[make_listing("A"), make_listing("A"), make_listing("FUND", "ETF")],
        document_files=[landed("A.json", doc), landed("FUND.json", doc)],
        daily_prices=[
            make_quote("A", "2020-12-31", 20.0),
            make_quote("FUND", "2020-12-31", 20.0),
        ],
    )
    (row,) = collect_rows(builds.screen_value(spark, data_dir).drop("period_end"))
    assert row == pytest.approx(
        {
            "symbol": "A",
            "fiscal_year": 2020,
            "market_cap": 100e6,
            "pb": 1.25,
            "dividend_yield": 50_000,
            "pe": 10,
            "roe": 0.2,
            "de": 0.5,
            "current_ratio": 2,
            "eps_growth": 0.25,
            "peg": 0.4,
        }
    )


def test_textbook_ratios_and_book_values(spark, market):
    data_dir = market(stored_periods=[stored(1, "A", "2020-12-31")])
    ratios_df = valuation.documented_ratios(spark, data_dir)
    assert collect_sorted_tuples(ratios_df, *ratios.textbook_ratios()) == [
        (0.125, 0.25, 0.01)
    ]
    book_values_df = valuation.book_values(spark, data_dir)
    assert collect_sorted_tuples(book_values_df, *ratios.book_values()) == [
        (80e6, 75e6, 76e6, 0.0)
    ]


def test_period_price_uses_latest_quote_within_lookback_window(spark, market):
    cases = {
        "EXACT": ([("03-31", 10.0)], 10.0),
        "NEVER_LATER": ([("04-01", 11.0), ("03-29", 9.0), ("03-27", 18.0)], 9.0),
        "DAY_TEN": ([("03-21", 7.0)], 7.0),
        "DAY_ELEVEN": ([("03-20", 7.0)], None),
        "HIGHEST": ([("03-31", 5.0), ("03-31", 6.0), ("03-31", math.inf)], 6.0),
        "NO_FALLBACK": ([("03-30", None), ("03-30", math.nan), ("03-29", 9.0)], None),
        "ZERO": ([("03-30", 0.0), ("03-29", 9.0)], 0.0),
    }
    doc = document(["2020-03-31"], ["2020-03-31"])
    other_doc = document(["2020-03-28"], ["2020-03-28"])
    data_dir = market(
        document_files=[
            landed("OTHER.json", other_doc),
            *(landed(f"{symbol}.json", doc) for symbol in cases),
        ],
        daily_prices=[
            make_quote(symbol, f"2020-{date}", close)
            for symbol, (quotes, _) in cases.items()
            for date, close in quotes
        ],
    )
    prices = dict(
        collect_sorted_tuples(
            statements.attach_period_price(spark, data_dir), "symbol", "price"
        )
    )
    assert prices == {symbol: price for symbol, (_, price) in cases.items()} | {
        "OTHER": None
    }

    exact_match_df = statements.attach_period_price(
        spark, data_dir, max_age_days=0
    ).dropna()
    assert collect_sorted_tuples(exact_match_df, "symbol") == [("EXACT",), ("HIGHEST",)]


def test_annual_growth_and_peg_with_gaps_zeros_and_losses(spark, market):
    eps = [-2.0, -1.0, 0.0, 0.0, 2.0, None, 3.0]
    data_dir = market(stored_periods=make_history_rows("yearly", 2014, "eps", eps))
    columns = ("period_end", "padded_eps", "eps_growth", "pe", "peg")
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            valuation.eps_growth_peg(spark, data_dir), *columns
        )
    ] == [
        (-2, None, -15, None),
        (-1, -0.5, -30, 0.6),
        (0, -1, 0, 0),
        (0, None, 0, None),
        (2, None, 15, 0),
        (3, 0.5, None, None),
        (3, 0, 10, 0),
    ]
    periods_df = read_table(spark, data_dir, "stored_periods").withColumns(
        ratios.valuation_ratios()
    )
    unfilled_rows = collect_sorted_tuples(
        with_eps_growth(periods_df, fill_gaps=False), "period_end", "eps_growth"
    )
    assert [growth for _, growth in unfilled_rows[-2:]] == [None, None]


def test_quarterly_growth_lags_by_rows_not_months(spark, market):
    rows = make_history_rows(
        "quarterly", 2019, "eps", [0.75, 1.0, 9.0, 1.2, 1.3, 1.5, 1.5]
    )
    del rows[2]
    growth_df = valuation.eps_growth_peg(spark, market(stored_periods=rows))
    assert [
        row[1] for row in collect_sorted_tuples(growth_df, "period_end", "eps_growth")
    ] == [None] * 4 + [1, 0.5]


def test_ttm_growth_is_null_when_base_quarters_sum_to_zero(spark, market):
    rows = make_history_rows(
        "quarterly", 2019, "eps", [0.1, 0.2, -0.3, 0.0, 1.0, 1.0, 1.0, 1.0]
    )
    latest_row = collect_sorted_tuples(
        valuation.eps_growth_ttm(spark, market(stored_periods=rows))
    )[-1]
    assert latest_row == ("A", day("2020-12-31"), 4.0, 0.0, None, 7.5)


def test_deduplication_keeps_latest_row_including_nulls(spark, market):
    rows = [stored(9, "A", "2020-12-31", eps=None), stored(1, "A", "2020-12-31")]
    ratios_df = valuation.valuation_ratios(spark, market(stored_periods=rows))
    assert collect_sorted_tuples(ratios_df, "pe", "pb") == [(None, 1.25)]


def test_late_filing_for_older_year_does_not_replace_newer_year(spark, market):
    data_dir = market(
        stored_periods=[
            stored(1, "A", "2019-12-31", filing_date=day("2021-03-01")),
            stored(2, "A", "2020-12-31", filing_date=day("2021-02-01")),
        ],
        daily_prices=[
            make_quote("A", f"2021-{date}", 20.0)
            for date in ("01-31", "02-01", "03-02")
        ],
    )
    assert collect_sorted_tuples(
        valuation.daily_valuation(spark, data_dir), "price_date", "period_end"
    ) == [
        (day("2021-02-01"), day("2020-12-31")),
        (day("2021-03-02"), day("2020-12-31")),
    ]


def test_price_gap_threshold_is_twelve_days(spark, market):
    data_dir = market(
        daily_prices=[
            make_quote("A", f"2020-{date}", None)
            for date in ("03-09", "03-20", "04-01")
        ],
        stored_periods=[
            stored(row_id, "A", f"2020-{date}")
            for row_id, date in enumerate(["03-30", "03-31", "04-01", "12-31"])
        ],
    )
    gaps_df = audits.audit_price_gaps(spark, data_dir)
    assert collect_sorted_tuples(gaps_df) == [
        ("A", day("2020-03-20"), day("2020-04-01"), 1, 1)
    ]


def test_value_at_threshold_is_near_miss(spark, market):
    rows = [
        stored(1, "A", "2019-12-31", eps=0.5),
        stored(2, "A", "2020-12-31", eps=1.0),
    ]
    near_misses_df = screens.screen_near_misses(spark, market(stored_periods=rows))
    assert collect_sorted_tuples(near_misses_df) == [
        ("A", day("2020-12-31"), "pe", 20.0, 20.0)
    ]


def test_negative_ratio_passes_basic_screen_but_fails_strict_screen(spark, market):
    rows = [
        stored(1, "A", "2019-12-31", eps=-1.0),
        stored(2, "A", "2020-12-31", eps=-2.0),
    ]
    data_dir = market(stored_periods=rows)
    assert collect_sorted_tuples(screens.screen_streaks(spark, data_dir)) == [
        ("A", 2020, 2020, 1, True)
    ]
    assert screens.screen_as_of(spark, data_dir).isEmpty()


def test_point_in_time_screen_ignores_restatement_until_loaded(spark, market):
    def end_of_day(date):
        return dt.datetime.fromisoformat(f"{date}T23:59:59Z")

    rows = [
        stored(1, "A", "2019-12-31", eps=1.6, loaded_at=end_of_day("2020-02-01")),
        stored(2, "A", "2020-12-31", loaded_at=end_of_day("2021-03-31")),
        stored(3, "A", "2020-12-31", eps=1.0, loaded_at=end_of_day("2021-07-01")),
    ]
    passing_df = screens.screen_point_in_time(spark, market(stored_periods=rows))
    expected = [(day("2021-03-31"), 2), (day("2021-06-30"), 2)]
    assert collect_sorted_tuples(passing_df, "as_of_date", "row_id") == expected


def test_dividend_streaks_ignore_sign_and_reset_at_missing_year(spark, market):
    rows = make_history_rows(
        "yearly", 2014, "dividends_paid", [1e6, 1e6, 4e6, 2e6, -3e6, -5e6]
    )
    del rows[1]
    records_by_symbol = by(
        "symbol", valuation.dividend_record(spark, market(stored_periods=rows))
    )
    assert records_by_symbol["A"] == {
        "symbol": "A",
        "last_year": 2019,
        "dividend_per_share": 1.0,
        "years_reported": 5,
        "years_paid": 5,
        "paying_streak": 4,
        "raising_streak": 2,
        "last_cut_year": 2017,
    }
