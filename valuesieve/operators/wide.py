"""Build the wide fundamentals table, with a column for every line item any company reports."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, transform

from valuesieve.columns import BALANCE_SHEET, FUNDAMENTALS_COLUMNS, STATEMENT_TYPES
from valuesieve.operators.line_items import is_line_item, wide_column_name
from valuesieve.sources.table_folder import WRITE_COLUMN

ITEM_COLUMN_SCHEMA = "statement_type STRING, line_item STRING, column_name STRING"


class ItemColumn(NamedTuple):
    """Mapping from a statement's line item to its column in the wide table."""

    statement_type: str
    line_item: str
    column_name: str


def _assign_unique_column_names(items: Iterable[ItemColumn]) -> list[ItemColumn]:
    """Sanitise names and resolve case-insensitive collisions, including with the fixed columns."""
    used_names = {name.casefold() for name in (*FUNDAMENTALS_COLUMNS, WRITE_COLUMN)}
    assigned_names: dict[tuple[str, str], str] = {}
    columns = []
    for item in sorted(items, key=lambda item: (item.column_name.casefold(), item)):
        preferred_name = item.column_name
        # Only the cash flow and the income statement are known to agree on net income.
        if (item.statement_type, item.line_item) == (BALANCE_SHEET, "netIncome"):
            preferred_name = "netIncome_bs"
        if (item.line_item, preferred_name) not in assigned_names:
            base = re.sub(r"\W", "_", preferred_name) or "unnamed"
            candidates = itertools.chain(
                [base], (f"{base}_{n}" for n in itertools.count(2))
            )
            name = next(
                name for name in candidates if name.casefold() not in used_names
            )
            used_names.add(name.casefold())
            assigned_names[item.line_item, preferred_name] = name
        columns.append(
            item._replace(column_name=assigned_names[item.line_item, preferred_name])
        )
    return columns


def collect_item_columns(parsed: DataFrame) -> list[ItemColumn]:
    """Return a column mapping for every line item in documents parsed with ``keep_reports``.

    The names define the output schema, so they must be collected to the driver.
    """
    items = (
        parsed.select(explode("reported_fields").alias("statement_type", "names"))
        .select("statement_type", explode("names").alias("line_item"))
        .filter(is_line_item())
        .distinct()
    )
    item_columns = items.select("*", wide_column_name())
    return _assign_unique_column_names(
        ItemColumn(*row) for row in item_columns.collect()
    )


def pivot_line_items(
    fundamentals: DataFrame, columns: Sequence[ItemColumn]
) -> DataFrame:
    """Pivot the report maps retained by a build into ``columns``."""
    line_items: dict[str, list[str]] = {statement: [] for statement in STATEMENT_TYPES}
    item_exprs: dict[str, Column] = {}
    for statement, line_item, name in columns:
        item_exprs.setdefault(
            name, col(statement)[len(line_items[statement])].alias(name)
        )
        line_items[statement].append(line_item)

    def to_ordered_array(statement: str) -> Column:
        # One loop per statement; a separate map lookup per column compiles to very slow code.
        names = lit(line_items[statement]).cast("array<string>")
        return transform(names, lambda name: col(statement)[name])

    ordered = fundamentals.withColumns(
        {part: to_ordered_array(part) for part in STATEMENT_TYPES}
    )
    return ordered.select(*FUNDAMENTALS_COLUMNS, *item_exprs.values())
