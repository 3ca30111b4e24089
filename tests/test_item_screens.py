"""Tests for screens on arbitrary line items."""

import pytest

from tests.compare import collect_sorted_tuples
from tests.markets import document, landed, make_quote, write_market
from valuesieve.operators.open_items import Item, ItemFilter
from valuesieve.plans.item_screens import screen_item_store, screen_line_items

PERIOD_END = "2020-12-31"
ITEM_NAMES = [
    "stock",
    "Stock",
    "a.b",
    "a b",
    "it's",
    'q"t',
    "[0]",
    "why?",
    "é",
    "price",
    "",
    " x",
    "\\",
]


@pytest.fixture(scope="module")
def screen(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("items")
    doc = document()
    reports = {
        statement: section["yearly"][PERIOD_END]
        for statement, section in doc["Financials"].items()
    }
    reports["Balance_Sheet"] |= {
        name: f"{i}.50" for i, name in enumerate(ITEM_NAMES, 1)
    }
    reports["Cash_Flow"] |= {"stock": "-3", "zero": 0, "text": "N/A", "nothing": None}
    tables = {
        "document_files": [landed("A.json", doc)],
        "daily_prices": [make_quote("A", PERIOD_END, 20.0)],
    }
    assert screen_line_items(
        spark, write_market(base_dir, **tables), str(base_dir), []
    ).isEmpty()
    return lambda *filters: screen_item_store(spark, f"{base_dir}/item_store", filters)


def test_item_names_match_exactly_and_do_not_overwrite_derived_columns(screen):
    result_df = screen(
        *(ItemFilter(Item("Balance_Sheet", name), ">", 0) for name in ITEM_NAMES)
    )
    expected = [
        (n, n + 0.5, 16 + len(ITEM_NAMES) + 2, 20)
        for n in range(1, len(ITEM_NAMES) + 1)
    ]
    assert (
        collect_sorted_tuples(
            result_df, "filter_no", "filter_value", "item_count", "price"
        )
        == expected
    )


def test_ratios_span_statements_and_non_numeric_items_fail_filters(screen):
    stock = Item("Balance_Sheet", "stock")
    stock_change = Item("Cash_Flow", "stock")
    missing_item, zero_item, *non_numeric_items = (
        Item("Cash_Flow", name)
        for name in ("absent", "zero", "text", "nothing", "date")
    )
    result_df = screen(
        ItemFilter(stock_change, "<", 0, per=stock),
        ItemFilter(missing_item, "<", 1, per=zero_item),
        ItemFilter(stock, ">", 1.5),
        ItemFilter(stock, "<", 9, per=missing_item),
        *(ItemFilter(item, "<", 1e99) for item in (missing_item, *non_numeric_items)),
    )
    assert collect_sorted_tuples(result_df, "filter_no", "filter_value") == [
        (1, -2),
        (2, 0),
    ]


def test_screen_scans_item_store_once_without_shuffle(screen):
    result_df = screen(
        *(ItemFilter(Item("Balance_Sheet", name), ">", 0) for name in ITEM_NAMES[:3])
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan and "json" not in plan
    assert all("/item_store/" in file for file in result_df.inputFiles())


def test_unknown_statement_or_comparison_raises():
    with pytest.raises(ValueError, match="Unknown statement"):
        Item("Balance", "cash")
    with pytest.raises(ValueError, match="Unknown comparison"):
        ItemFilter(Item("Cash_Flow", "cash"), "=", 1)
