"""Compare column expressions with hand-calculated values. Invalid inputs are synthetic."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from tests.markets import day
from valuesieve.functions import ratios
from valuesieve.functions.conversion import to_day, to_money, to_number
from valuesieve.functions.criteria import Criterion, meets_criteria
from valuesieve.functions.files import file_stem, symbol_from_file_name
from valuesieve.functions.fiscal import fiscal_quarter, month_number, quarter_end
from valuesieve.workspace import small_table


def assert_function_results(spark, function, input_types, cases):
    """Check ``function`` against ``cases``, which maps an argument or tuple to its expected value."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    df = small_table(
        spark, rows, ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(input_types))
    )
    results = df.select(function(*map(col, df.columns))).collect()
    assert dict(zip(cases, (row[0] for row in results), strict=True)) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_number_parses_only_finite_decimals(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid_cases = {
        "-12.50": -12.5,
        "12.": 12.0,
        ".5": 0.5,
        "1.2E+09": 1.2e9,
        "  7 ": 7.0,
        "+3": 3.0,
    }
    invalid_inputs = [
        "",
        " ",
        ".",
        "-",
        "NaN",
        "inf",
        "1,250.00",
        "1d",
        "0x1p3",
        "1e999",
        "4\n",
        "٣",
        None,
    ]
    assert_function_results(
        spark, to_number, ["STRING"], valid_cases | dict.fromkeys(invalid_inputs)
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=30))
def test_to_number_round_trips_finite_floats(spark, values):
    assert_function_results(
        spark, to_number, ["STRING"], {repr(value): value for value in values}
    )


def test_to_day_parses_only_valid_iso_dates(spark):
    invalid_inputs = [
        "2021-02-29",
        "0000-00-00",
        "0000-01-01",
        "2020-1-01",
        "2020/01/01",
        "1234",
        "",
        None,
    ]
    padded_inputs = [" 2020-01-01", "2020-01-01 ", "2020-01-01\n", "2020-01-01T00:00"]
    cases = {"2020-02-29": dt.date(2020, 2, 29)} | dict.fromkeys(
        invalid_inputs + padded_inputs
    )
    assert_function_results(spark, to_day, ["STRING"], cases)


def test_to_money_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    cases = {
        "1.005": Decimal("1.01"),
        "-2.675": Decimal("-2.68"),
        "0E50": Decimal("0.00"),
        "1e-999999999": Decimal("0.00"),
        "9999999999999.994": Decimal("9999999999999.99"),
        "9999999999999.995": None,
        "N/A": None,
    }
    assert_function_results(spark, lambda text: to_money(text, 15), ["STRING"], cases)


def test_month_number_requires_exact_name_by_default(spark):
    invalid_cases = dict.fromkeys(["Sep.", "May ", "12", None])
    assert_function_results(
        spark,
        month_number,
        ["STRING"],
        {"January": 1, "December": 12, "may": None} | invalid_cases,
    )
    assert_function_results(
        spark,
        lambda name: month_number(name, any_case=True),
        ["STRING"],
        {"mAY": 5} | invalid_cases,
    )


def test_fiscal_quarter_depends_only_on_month(spark):
    labels = {
        "2020-12-31": "Q1",
        "2021-03-31": "Q2",
        "2021-06-30": "Q3",
        "2021-09-25": "Q4",
        "2021-01-31": None,
    }
    cases = {(day(date), 9): label for date, label in labels.items()}
    assert_function_results(spark, fiscal_quarter, ["DATE", "INT"], cases)


def test_quarter_ends_are_derived_from_fiscal_year_end(spark):
    def build_quarter_ends(year, month):
        return array(*(quarter_end(year, month, quarter) for quarter in (1, 2, 3, 4)))

    expected = ["2019-08-31", "2019-11-30", "2020-02-29", "2020-05-31"]
    assert_function_results(
        spark, build_quarter_ends, ["INT", "INT"], {(2020, 5): list(map(day, expected))}
    )


def test_ratio_returns_zero_for_zero_denominator_and_null_on_overflow(spark):
    cases = {(1.0, 4.0): 0.25, (1.0, 0.0): 0.0, (None, 0.0): 0.0, (1.0, None): None}
    assert_function_results(
        spark, ratios.ratio, ["DOUBLE", "DOUBLE"], cases | {(1e300, 1e-300): None}
    )


def test_growth_functions_differ_only_for_zero_base(spark):
    shared_cases = {(3.0, 2.0): 0.5, (-1.0, -2.0): -0.5, (None, 2.0): None}
    input_types = ["DOUBLE", "DOUBLE"]
    assert_function_results(
        spark, ratios.growth, input_types, shared_cases | {(1.0, 0.0): None}
    )
    assert_function_results(
        spark,
        ratios.growth_or_zero,
        input_types,
        shared_cases | {(1.0, 0.0): 0.0, (None, 0.0): 0.0},
    )


def test_strict_criterion_rejects_threshold_value_and_null(spark):
    cases = {20.0: False, math.nextafter(20, 0): True, None: False, -5.0: True}
    assert_function_results(
        spark, lambda _: Criterion("c0", "<", 20).is_met(), ["DOUBLE"], cases
    )


@pytest.mark.parametrize(("match", "one_of_two"), [("all", False), ("any", True)])
def test_criteria_combine_with_all_or_any(spark, match, one_of_two):
    criteria = [Criterion("c0", ">=", 1), Criterion("c1", "<=", 1)]
    cases = {(1.0, 1.0): True, (1.0, None): one_of_two, (0.0, 2.0): False}
    assert_function_results(
        spark, lambda *_: meets_criteria(criteria, match), ["DOUBLE", "DOUBLE"], cases
    )


def test_unknown_comparison_or_match_mode_raises():
    with pytest.raises(ValueError, match="comparison"):
        Criterion("pe", "=", 1)
    with pytest.raises(ValueError, match="match mode"):
        meets_criteria([], "most")


def test_extracts_stem_and_symbol_from_file_name(spark):
    stems = {
        "AA.B.json": "AA.B",
        "X.json.bak": "X.json",
        "X.": "X",
        ".a.b": ".a",
        "a\n.b": "a\n",
    }
    assert_function_results(
        spark,
        file_stem,
        ["STRING"],
        stems | {name: name for name in ("X", ".keep", "..a")},
    )
    cases = {"AA.B.json": "AA.B"} | dict.fromkeys(
        [".json", "X.JSON", "X.json.bak", "X.json\n"]
    )
    assert_function_results(
        spark, lambda name: symbol_from_file_name(name, ".json"), ["STRING"], cases
    )
