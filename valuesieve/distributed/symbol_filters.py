"""Filter large tables by symbol, using the cheapest strategy for the number of symbols.

A short list is pushed down to the Parquet reader, which skips row groups using their Bloom filters
and dictionaries. A longer list is broadcast; if it is too large, a Bloom filter is broadcast
instead. A few covering ranges are always pushed down for min/max pruning, since symbols from one
day's downloads or one exchange are clustered in sort order, however many there are.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, substring

from valuesieve.distributed.bloom import MAX_USEFUL_KEYS, BloomFilter
from valuesieve.workspace import materialize

MAX_LISTED_SYMBOLS = 2_000
MAX_BROADCAST_SYMBOLS = 200_000
MAX_RANGES = 8
_PREFIX_BYTES = 2
_COMPARED_BYTES = 16

Range = tuple[str, str]


def covering_ranges(
    ranges: Iterable[Range], max_ranges: int = MAX_RANGES
) -> list[Range]:
    """Merge disjoint ``ranges`` into at most ``max_ranges`` ranges, excluding the widest gaps."""

    def to_ordinal(text: str) -> int:
        return int.from_bytes(
            text.encode()[:_COMPARED_BYTES].ljust(_COMPARED_BYTES, b"\0")
        )

    ranges = sorted(ranges)
    gaps = {
        i: to_ordinal(ranges[i][0]) - to_ordinal(ranges[i - 1][1])
        for i in range(1, len(ranges))
    }
    splits = sorted(
        {0, *sorted(gaps, key=gaps.get, reverse=True)[: max_ranges - 1], len(ranges)}
    )
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in zip(splits, splits[1:])
    ]


def _in_any_range(column: str, ranges: list[Range]) -> Column:
    return reduce(
        operator.or_, (col(column).between(*bounds) for bounds in ranges), lit(False)
    )


def _is_listed(column: str, values: list[str]) -> Column:
    """Build an IN predicate like ``isin``, but with a single JVM call for the whole list."""
    literals = ", ".join(f"string(X'{value.encode().hex()}')" for value in values)
    return expr(f"{column} IN ({literals or 'NULL'})")


class SymbolFilter:
    """Filter rows by a materialized, distinct ``symbols_df``, whose size affects only performance.

    ``column`` holds symbols, or names derived from them, in both ``symbols_df`` and the input rows.
    """

    def __init__(self, symbols_df: DataFrame, column: str = "symbol") -> None:
        self._column = column
        self._symbols = symbols_df.select(column).dropna()
        head_values = [value for (value,) in self._symbols.take(MAX_LISTED_SYMBOLS + 1)]
        self._is_listed = len(head_values) <= MAX_LISTED_SYMBOLS
        extents = (
            [(value, value, 1) for value in head_values]
            if self._is_listed
            else self._extents()
        )
        self._count = sum(count for _, _, count in extents)
        in_range = _in_any_range(
            column, covering_ranges(extent[:2] for extent in extents)
        )
        self._pushed = (
            _is_listed(column, head_values) & in_range if self._is_listed else in_range
        )
        needs_bloom = MAX_BROADCAST_SYMBOLS < self._count <= MAX_USEFUL_KEYS
        self._bloom = (
            BloomFilter(self._symbols, column, self._count) if needs_bloom else None
        )

    def _extents(self) -> list[tuple[str, str, int]]:
        """Return the min, max and count of symbols for each of at most 65,536 prefixes."""
        prefix = substring(col(self._column).cast("binary"), 1, _PREFIX_BYTES)
        agg_exprs = F.min(self._column), F.max(self._column), F.count("*")
        return [
            row[1:] for row in self._symbols.groupBy(prefix).agg(*agg_exprs).collect()
        ]

    def _candidates(self, rows: DataFrame) -> DataFrame:
        rows = rows.filter(self._pushed)
        return self._bloom.candidates(rows) if self._bloom else rows

    def _confirmed(self, candidates_df: DataFrame) -> DataFrame:
        if self._is_listed:
            return candidates_df
        join_strategy = "broadcast" if self._count <= MAX_BROADCAST_SYMBOLS else "merge"
        return candidates_df.join(
            self._symbols.hint(join_strategy), self._column, "left_semi"
        )

    def rows(self, rows: DataFrame) -> DataFrame:
        """Return matching rows. Few non-matching rows are shuffled; none for small symbol sets."""
        return self._confirmed(self._candidates(rows))

    def aggregated(
        self, rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a per-symbol ``aggregate`` to the matching rows without shuffling raw rows."""
        if self._count <= MAX_BROADCAST_SYMBOLS:
            return aggregate(self.rows(rows))
        return self._confirmed(aggregate(self._candidates(rows)))


def only_symbols(rows: DataFrame, symbols_df: DataFrame) -> DataFrame:
    """Filter rows to the symbols in ``symbols_df``, which must be materialized and distinct."""
    return SymbolFilter(symbols_df).rows(rows)


def pending_symbols(documents_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return document symbols that are not in ``processed_df``, without reading document bodies."""
    return documents_df.select("symbol").join(
        processed_df.select("symbol").distinct(), "symbol", "anti"
    )


def exclude_symbols(documents_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return documents whose symbols are not in ``processed_df``, identified by name only."""
    return only_symbols(
        documents_df, materialize(pending_symbols(documents_df, processed_df))
    )
