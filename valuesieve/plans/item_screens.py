"""Jobs that screen on any reported line item, using a store of all line items."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from valuesieve.columns import BALANCE_SHEET, CASH_FLOW, INCOME_STATEMENT, PERIOD_KEY
from valuesieve.operators.fundamentals import build
from valuesieve.operators.open_items import (
    Item,
    ItemFilter,
    apply_item_filters,
    with_items,
)
from valuesieve.plans.builds import publish_build
from valuesieve.sources.outputs import Outputs
from valuesieve.sources.table_folder import TableFolder
from valuesieve.sources.tables import read_documents, read_table

ITEM_STORE = "item_store"
_REVENUE = Item(INCOME_STATEMENT, "totalRevenue")
_CURRENT_ASSETS = Item(BALANCE_SHEET, "totalCurrentAssets")
# High gross margin, low capex, low inventory, and four rarely reported line items.
SAVED_FILTERS = (
    ItemFilter(Item(INCOME_STATEMENT, "grossProfit"), ">", 0.4, per=_REVENUE),
    ItemFilter(Item(CASH_FLOW, "capitalExpenditures"), ">", -0.05, per=_REVENUE),
    ItemFilter(Item(BALANCE_SHEET, "inventory"), "<", 0.25, per=_CURRENT_ASSETS),
    ItemFilter(Item(CASH_FLOW, "inventory"), "<", 0),
    ItemFilter(Item(BALANCE_SHEET, "Inventory"), ">", 0),
    ItemFilter(Item(BALANCE_SHEET, "other.reserves"), ">", 0),
    ItemFilter(Item(INCOME_STATEMENT, "price"), ">", 0),
)


def screen_item_store(
    spark: SparkSession, store_path: str, filters: Sequence[ItemFilter]
) -> DataFrame:
    """Apply each filter to every period in an item store, without reading source documents."""
    matches = apply_item_filters(TableFolder.open(spark, store_path).read(), filters)
    value_columns = ("filter_value", "item_count", "price", "market_cap")
    return matches.select("filter_no", *PERIOD_KEY, *value_columns)


def screen_line_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    filters: Sequence[ItemFilter] = SAVED_FILTERS,
) -> DataFrame:
    """Store the fundamentals with all line items, then screen on item values or item ratios.

    The ``item_store`` table is independent of the filters, so ``screen_item_store`` can reuse it.
    """
    outputs = Outputs(spark, out_dir)
    quotes = read_table(spark, data_dir, "daily_prices")
    result = build(read_documents(spark, data_dir), quotes, keep_reports=True)
    result = replace(result, fundamentals=with_items(result.fundamentals))
    publish_build(outputs, result, ITEM_STORE, "build_rejects")
    return screen_item_store(spark, outputs.path(ITEM_STORE), filters)
