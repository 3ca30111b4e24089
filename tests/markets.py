"""Small market datasets for tests. All companies, figures and malformed inputs are synthetic."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from valuesieve.columns import AMOUNTS, BALANCE_SHEET_AMOUNTS, STATEMENT_TYPES

_TEXT = pa.string()
_DAY = pa.date32()
_NUMBER = pa.float64()
_ID = pa.int64()
_TIMESTAMP = pa.timestamp("us", "UTC")
_FILE_FIELDS = {"file_name": _TEXT, "landed_at": _TIMESTAMP, "body": _TEXT}
_API_CALL_FIELDS = {
    "fetch_id": _ID,
    "symbol": _TEXT,
    "fetched_at": _TIMESTAMP,
    "http_status": pa.int32(),
    "body": _TEXT,
}
_CRITERION = pa.struct({"metric": _TEXT, "comparison": _TEXT, "threshold": _NUMBER})
TABLE_SCHEMAS = {
    "tickers": dict.fromkeys(
        ["code", "security_name", "exchange_code", "currency", "security_type"], _TEXT
    ),
    "document_files": _FILE_FIELDS,
    "price_files": _FILE_FIELDS,
    "document_responses": _API_CALL_FIELDS,
    "price_responses": _API_CALL_FIELDS,
    "daily_prices": {
        "symbol": _TEXT,
        "price_date": _DAY,
        "adjusted_close": _NUMBER,
        "volume": _ID,
    },
    "stored_periods": {
        "row_id": _ID,
        "symbol": _TEXT,
        "frequency": _TEXT,
        "period_end": _DAY,
        "filing_date": _DAY,
        "currency_symbol": _TEXT,
        "loaded_at": _TIMESTAMP,
        **dict.fromkeys(["price", "eps", *AMOUNTS], _NUMBER),
    },
    "watchlists": {"watchlist_id": _ID, "symbol": _TEXT},
    "saved_screens": {
        "screen_id": _ID,
        "screen_name": _TEXT,
        "match_mode": _TEXT,
        "criteria": pa.list_(_CRITERION),
    },
}

START_TIME = dt.datetime(2024, 7, 1, tzinfo=dt.UTC)
PRICE_HEADER = "Date,Close,Adjusted_close"

# These figures pass the value screen given a price of 20 and a lower prior-year EPS.
BASELINE_FIGURES = {
    "eps": 2.0,
    "net_income": 10e6,
    "dividends_paid": 1e6,
    "common_stock_shares_outstanding": 5e6,
    "total_stockholder_equity": 80e6,
    "common_stock_total_equity": 50e6,
    "preferred_stock_total_equity": 4e6,
    "total_current_assets": 30e6,
    "total_current_liabilities": 15e6,
    "long_term_debt_total": 30e6,
    "short_long_term_debt_total": 10e6,
    "long_term_debt": 18e6,
    "current_long_term_debt": 2e6,
    "total_assets": 140e6,
    "total_liab": 60e6,
    "intangible_assets": 5e6,
}

day = dt.date.fromisoformat


def write_market(folder: Path, **tables: list[dict]) -> str:
    for name, columns in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.pop(name, []), pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def make_listing(code, security_type="Common Stock", **columns) -> dict:
    return {"code": code, "security_type": security_type, **columns}


def landed(file_name: str, body: str | dict) -> dict:
    text = json.dumps(body) if isinstance(body, dict) else body
    return {"file_name": file_name, "landed_at": START_TIME, "body": text}


def call(
    fetch_id: int, symbol: str, body, seconds: float = 0, status: int | None = 200
) -> dict:
    return {
        "fetch_id": fetch_id,
        "symbol": symbol,
        "fetched_at": START_TIME + dt.timedelta(seconds=seconds),
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def make_quote(symbol: str, date: str | None, close: float | None) -> dict:
    return {"symbol": symbol, "price_date": date and day(date), "adjusted_close": close}


def make_price_csv(closes: dict[str, object], footer: bool = False) -> str:
    lines = [f"{date},1,{close}" for date, close in closes.items()]
    return "\n".join([PRICE_HEADER, *lines, *(["1234"] if footer else [])])


def stored(
    row_id: int, symbol: str, period_end: str, frequency="yearly", **overrides
) -> dict:
    return {
        "row_id": row_id,
        "symbol": symbol,
        "frequency": frequency,
        "period_end": day(period_end),
        "filing_date": day(period_end) + dt.timedelta(days=30),
        "currency_symbol": "USD",
        "loaded_at": START_TIME + dt.timedelta(seconds=row_id),
        "price": 20.0,
        **BASELINE_FIGURES,
        **overrides,
    }


def document(
    quarters=("2020-12-31",), years=("2020-12-31",), year_end="December"
) -> dict:
    """Build a valid fundamentals document from period dates or dicts of figure overrides by date."""
    financials = {
        statement: {"quarterly": {}, "yearly": {}} for statement in STATEMENT_TYPES
    }
    earnings = {"History": {}, "Annual": {}}
    for frequency, earnings_key, periods in ("quarterly", "History", quarters), (
        "yearly",
        "Annual",
        years,
    ):
        for date in periods:
            figures = BASELINE_FIGURES | (
                periods[date] if isinstance(periods, dict) else {}
            )
            formatted = {
                key: None if x is None else f"{x:.2f}" for key, x in figures.items()
            }
            line_items = {
                "Balance_Sheet": {
                    item: formatted[key] for key, item in BALANCE_SHEET_AMOUNTS.items()
                },
                "Cash_Flow": {
                    "netIncome": formatted["net_income"],
                    "dividendsPaid": formatted["dividends_paid"],
                },
                "Income_Statement": {"netIncome": formatted["net_income"]},
            }
            filing_date = str(day(date) + dt.timedelta(days=30))
            for statement in STATEMENT_TYPES:
                metadata = {
                    "date": date,
                    "filing_date": filing_date,
                    "currency_symbol": "USD",
                }
                financials[statement][frequency][date] = (
                    metadata | line_items[statement]
                )
            earnings[earnings_key][date] = {"date": date, "epsActual": figures["eps"]}
    return {
        "General": {"FiscalYearEnd": year_end},
        "Financials": financials,
        "Earnings": earnings,
    }


def month_ends(first_year: int, last_year: int, months) -> list[str]:
    return [
        f"{year}-{month:02d}-{calendar.monthrange(year, month)[1]}"
        for year in range(first_year, last_year + 1)
        for month in sorted(months)
    ]


EDGE_CASE_SYMBOLS = [
    *"NA NULL null 1E5 007 AA aa AA.B _X .Y A:B A%41 a+b x=y * [z] #h \\N É 😀😀😀😀😀😀".split(),
    "a,b",
    'q"t',
    " pad ",
    "line\nbreak",
    "cr\rlf\r\n",
    "__HIVE_DEFAULT_PARTITION__",
]
_BAD_CELLS = [
    *"N/A NaN inf -Infinity 1,250.00 1d 0x1p3 1e999 . - 0 0E50 12. .5 +7 1.2E+09".split(),
    *"1.005 -2.675 9999999999999.995 123456789012345678.99 1e25".split(),
    *[None, "", " 3.50 ", "4\n", "\t4", 100, -7],
]
_BAD_DATES = [
    None,
    "",
    "0000-00-00",
    "2021-02-30",
    "2021/03/31",
    "2021-3-31",
    " 2021-03-31",
]
_EXTRA_ITEMS = [
    "inventory",
    "Inventory",
    "a.b",
    "a b",
    "réserve",
    "price",
    "eps",
    "`",
    "",
]


def _random_figures(rng: random.Random, growth_factor: float) -> dict:
    figures = {
        name: round(x * rng.uniform(0.8, 1.3), 2)
        for name, x in BASELINE_FIGURES.items()
    }
    figures["eps"] = round(figures["eps"] * growth_factor, 1)
    for name in figures:
        if rng.random() < (0.15 if name == "eps" else 0.03):
            figures[name] = rng.choice([None, 0.0, -figures[name]])
    return figures


def _random_periods(
    rng: random.Random, year_end_month: int
) -> tuple[list[str], list[str]]:
    quarter_months = [(year_end_month + offset - 1) % 12 + 1 for offset in (0, 3, 6, 9)]
    quarters = month_ends(
        rng.choice([2019, 2021]), rng.choice([2022, 2022, 2025]), quarter_months
    )
    years = month_ends(2017, rng.choice([2022, 2023]), [year_end_month])
    off_cycle_dates = ["2020-06-27", "2021-01-31", "2021-09-25"]
    return tuple(
        sorted(
            {date for date in dates if rng.random() > 0.06}
            | {*rng.sample(off_cycle_dates, extra_count)}
        )
        for dates, extra_count in (
            (quarters, rng.choice([0, 0, 1])),
            (years, rng.choice([0, 0, 0, 1])),
        )
    )


def _corrupt_section(rng: random.Random, section: dict, is_statement: bool) -> None:
    extra_items = (
        rng.sample(_EXTRA_ITEMS, 2)
        if is_statement
        else ["epsEstimate", "surprisePercent"]
    )
    for key, record in list(section.items()):
        for item in extra_items:
            record[item] = rng.choice(
                _BAD_CELLS if is_statement else [None, "x", "1.5", 2, 2.5]
            )
        match rng.randrange(70):
            case 0:
                del section[key]
            case 1:
                section[key] = rng.choice([None, 5, "", [], json.dumps(record)])
            case 2:
                section[key] = {}
            case 3:
                record["date"] = rng.choice(_BAD_DATES)
            case 4 | 5:
                conflicting_record = record | {rng.choice(list(record)[1:]): "77.00"}
                section[rng.choice(["0000-00-00", "z", f"{key}b"])] = conflicting_record
            case 6 | 7:
                record[rng.choice(list(record))] = rng.choice(_BAD_CELLS)
            case 8:
                del record[rng.choice(list(record))]


def _random_body(rng: random.Random, symbol: str) -> str:
    """Generate a randomly corrupted JSON body. Its base periods and figures are fixed per symbol."""
    symbol_rng = random.Random(symbol)
    year_end_month = symbol_rng.choice([12, 12, 9, 5])
    quarters, years = (
        {date: _random_figures(symbol_rng, 1.15**i) for i, date in enumerate(dates)}
        for dates in _random_periods(symbol_rng, year_end_month)
    )
    month_name = calendar.month_name[year_end_month]
    doc = document(
        quarters,
        years,
        rng.choice(
            [month_name] * 25 + [month_name.lower(), f"{month_name} ", None, 12]
        ),
    )
    section_groups = [*doc["Financials"].values(), doc["Earnings"]]
    for group in section_groups:
        for section in group.values():
            _corrupt_section(rng, section, group is not doc["Earnings"])
    if rng.random() < 0.12:
        group = rng.choice(section_groups)
        group[rng.choice(list(group))] = rng.choice(
            [None, {}, [], "", [{"date": "x"}], {"k": None}]
        )
    body = json.dumps(
        doc, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    body = body.replace(
        '"USD"', rng.choice(['"USD"', '"USD"', '""', "null", '" a,\\"b\\n"'])
    )
    invalid_bodies = [
        "",
        " ",
        "{}",
        "null",
        "<html>",
        body[:-1],
        f"{body} x",
        body * 2,
        f"[{body}]",
    ]
    return rng.choice(invalid_bodies) if rng.random() < 0.15 else body


def _random_price_csv(rng: random.Random, footer: bool) -> str:
    headers = [PRICE_HEADER] * 6 + [
        "Adjusted_close,Date,Date",
        "Date,Close",
        "date,Adjusted_close",
    ]
    header = rng.choice(headers)
    lines = [header]
    for _ in range(rng.choice([0, 1, 40, 40, 40])):
        date = day("2021-12-10") + dt.timedelta(days=rng.randrange(30))
        cells = {
            "Date": rng.choice(_BAD_DATES[1:]) if rng.random() < 0.1 else date,
            "Adjusted_close": rng.choice(
                ["N/A", "inf", "0", "", " 5 ", 19.5, 20, 21.25, 22]
            ),
        }
        line = ",".join(str(cells.get(name, 1)) for name in header.split(","))
        lines.append(rng.choice([line] * 12 + ["", line[:10], f"{line},surplus"]))
    line_sep = rng.choice(["\n", "\r\n"])
    text = line_sep.join(lines + ["99"] * (footer and rng.random() < 0.9))
    return rng.choice(
        [text] * 5 + [text + line_sep * 2, line_sep + text, f"{text}\r", "", line_sep]
    )


def _random_quotes(rng: random.Random, symbol: str) -> list[dict]:
    quotes, date = [], day("2019-11-01")
    while date < day("2023-05-01"):
        date += dt.timedelta(days=rng.choice([1, 1, 2, 3, 5, 10, 11, 12, 40]))
        for _ in range(rng.choice([1, 1, 1, 1, 2, 5])):
            invalid_close = rng.choice(
                [None, 0.0, -0.0, -3.0, math.nan, math.inf, -math.inf]
            )
            close = (
                invalid_close if rng.random() < 0.1 else float(rng.randrange(15, 30))
            )
            quotes.append(
                make_quote(symbol, None if rng.random() < 0.02 else str(date), close)
            )
    return quotes


def _random_stored_rows(rng: random.Random, symbols: list[str]) -> list[dict]:
    rows = []
    for i, symbol in enumerate(symbols):
        # Every fourth symbol uses the same seed, producing duplicates of one company.
        symbol_rng = random.Random(symbol if i % 4 else "copy")
        for frequency, dates in zip(
            ("quarterly", "yearly"), _random_periods(symbol_rng, 12)
        ):
            for period_index, date in enumerate(dates):
                row = stored(
                    0,
                    symbol,
                    date,
                    frequency,
                    **_random_figures(symbol_rng, 1.15**period_index),
                )
                row["price"] = symbol_rng.choice(
                    [None, 0.0, *map(float, range(15, 30))]
                )
                filing_lag = dt.timedelta(
                    days=symbol_rng.choice([30, 30, 30, 45, 0, -5, 500])
                )
                row["filing_date"] = (
                    None
                    if symbol_rng.random() < 0.05
                    else row["period_end"] + filing_lag
                )
                restated = row | {
                    symbol_rng.choice(["eps", "total_liab", "currency_symbol"]): None
                }
                rows += symbol_rng.choice(
                    [[row]] * 8 + [[row, row], [row, restated, restated, row]]
                )
    # Each batch of three rows shares a load timestamp, and the batches span several years.
    return [
        row
        | {
            "row_id": 7 * i - 50,
            "loaded_at": START_TIME - dt.timedelta((len(rows) - i) // 3 * 5),
        }
        for i, row in enumerate(rows)
    ]


def _random_api_calls(
    rng: random.Random, symbols: list[str], count: int, make_body
) -> list[dict]:
    calls = []
    for fetch_id in rng.sample(range(1000), count):
        symbol = rng.choice([symbols[0], rng.choice(symbols), rng.choice(symbols)])
        seconds = rng.choice([-1, 0, 0, 0.5, 3600, 3600.5, 7199, 7200, 86400])
        body = rng.choice([None, ""]) if rng.random() < 0.1 else make_body(symbol)
        status = rng.choice([200] * 8 + [None, 429])
        calls += [call(fetch_id, symbol, body, seconds, status)] * rng.choice(
            [1, 1, 1, 2, 4]
        )
    return rng.sample(calls, len(calls))


def _random_screen(rng: random.Random, screen_id: int) -> dict:
    def make_criterion() -> dict:
        return {
            "metric": rng.choice(
                ["pe", "pb", "roe", "peg", "eps_growth"] * 5 + ["PE", None]
            ),
            "comparison": rng.choice(["<", "<=", ">", ">="] * 5 + ["=", None]),
            "threshold": rng.choice([0.0, 1.0, 5.0] * 8 + [None, math.nan, math.inf]),
        }

    choices = [
        [make_criterion()],
        [make_criterion()] * 2,
        [make_criterion(), make_criterion(), make_criterion()],
    ]
    return {
        "screen_id": screen_id,
        "match_mode": rng.choice(["all", "any"] * 6 + ["ALL", None]),
        "criteria": rng.choice(choices * 4 + [None, [], [make_criterion(), None]]),
    }


def make_edge_case_market(seed: int) -> dict[str, list[dict]]:
    """Generate all nine tables with many nulls, duplicates, ties, malformed values and edge-case symbols."""
    rng = random.Random(seed)
    nonempty_symbols = EDGE_CASE_SYMBOLS + [f"S{seed}N{i}" for i in range(24)]
    symbols = [*nonempty_symbols, ""]

    def subsample(values: list[str]) -> list[str]:
        return [value for value in values if rng.random() < 0.85]

    misnamed_files = [
        landed(name, "x")
        for name in (".keep", ".json", ".csv", "..a", "X", "X.", "X.JSON")
    ]
    security_types = ["Common Stock"] * 5 + [
        "common stock",
        "Common Stock ",
        "ETF",
        None,
    ]
    security_names = ['A, "B"', "two\nlines", "back\\", "", None]
    return {
        "tickers": [
            make_listing(
                rng.choice([*symbols, None, "UNSEEN"]),
                rng.choice(security_types),
                security_name=rng.choice(security_names),
                exchange_code=rng.choice(["ALL", "X", "", "unknown", None]),
            )
            for _ in range(150)
        ],
        "document_files": misnamed_files
        + [
            landed(f"{s}.json", _random_body(rng, s))
            for s in subsample(nonempty_symbols)
        ],
        "price_files": misnamed_files
        + [
            landed(f"{symbol}.csv", _random_price_csv(rng, False))
            for symbol in subsample(nonempty_symbols)
        ],
        "document_responses": _random_api_calls(
            rng, symbols, 60, lambda s: _random_body(rng, s)
        ),
        "price_responses": _random_api_calls(
            rng, symbols, 90, lambda _: _random_price_csv(rng, True)
        ),
        "daily_prices": [
            row
            for symbol in subsample(symbols[2:])
            for row in _random_quotes(rng, symbol)
        ]
        + [make_quote(symbols[1], None, None)],
        "stored_periods": _random_stored_rows(rng, subsample(symbols)),
        "watchlists": [
            {
                "watchlist_id": rng.randrange(12),
                "symbol": rng.choice([*symbols, None, "UNSEEN"]),
            }
            for _ in range(90)
        ]
        + [{"watchlist_id": 99, "symbol": None}],
        "saved_screens": [_random_screen(rng, screen_id) for screen_id in range(30)],
    }
