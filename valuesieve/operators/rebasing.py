"""Merge price downloads into the stored history, rebasing it for splits and dividends.

A vendor adjusts all past closes with every split or dividend, so a new download differs from the
stored history by a constant factor. Each factor depends on all earlier ones, so a symbol's
downloads must be applied sequentially. They are first parsed and reduced to arrays in parallel,
then merged one at a time into the history, which holds at most one entry per calendar day.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_from_unix_date,
    expr,
    flatten,
    lit,
    pmod,
    struct,
    unix_date,
)

from valuesieve.operators.downloads import RECENCY_COLUMNS
from valuesieve.operators.prices import filter_traded_quotes
from valuesieve.workspace import stage, task_count_for_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_DAYS = 32
_RESULT_SCHEMA = "symbol STRING, day INT, quoted_price DOUBLE, price DOUBLE, is_gap BOOLEAN, fetch_id BIGINT"


class RebaseResult(NamedTuple):
    """The rebased ``prices``, and the ``gaps``: downloads that do not overlap their history."""

    prices: DataFrame
    gaps: DataFrame


class _PriceSeries(NamedTuple):
    symbol: str
    fetch_id: int | None
    days: np.ndarray
    prices: np.ndarray


def _rows(
    series: _PriceSeries, rebased_prices: np.ndarray, *, is_gap: bool
) -> pa.RecordBatch:
    num_rows = len(series.days)
    return pa.record_batch(
        {
            "symbol": pa.repeat(series.symbol, num_rows),
            "day": series.days,
            "quoted_price": series.prices,
            "price": rebased_prices,
            "is_gap": pa.repeat(is_gap, num_rows),
            "fetch_id": pa.repeat(pa.scalar(series.fetch_id, pa.int64()), num_rows),
        }
    )


def _apply_downloads_in_order(
    symbol: str, downloads: Iterable[_PriceSeries]
) -> Iterator[pa.RecordBatch]:
    days = np.empty(0, np.int32)
    quoted_prices = np.empty(0)
    prices = np.empty(0)
    for new in downloads:
        _, old_ix, new_ix = np.intersect1d(
            days, new.days, assume_unique=True, return_indices=True
        )
        if len(old_ix):
            prices = prices * np.median(new.prices[new_ix] / prices[old_ix])
        elif len(days):
            yield _rows(new, new.prices, is_gap=True)
        days = np.concatenate([np.delete(days, old_ix), new.days])
        quoted_prices = np.concatenate([np.delete(quoted_prices, old_ix), new.prices])
        prices = np.concatenate([np.delete(prices, old_ix), new.prices])
    yield _rows(_PriceSeries(symbol, None, days, quoted_prices), prices, is_gap=False)


def _unpack_series(batch: pa.RecordBatch) -> Iterator[_PriceSeries]:
    offsets = np.arange(_BLOCK_DAYS, dtype=np.int32)
    for symbol, fetch_id, first_days, highs in zip(*batch.columns, strict=True):
        days = np.add.outer(first_days.values.to_numpy(), offsets).ravel()
        prices = highs.values.to_numpy(zero_copy_only=False)
        is_traded = ~np.isnan(prices)
        yield _PriceSeries(
            symbol.as_py(), fetch_id.as_py(), days[is_traded], prices[is_traded]
        )


def _rebase_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    series = chain.from_iterable(map(_unpack_series, batches))
    for symbol, downloads in groupby(series, attrgetter("symbol")):
        yield from _apply_downloads_in_order(symbol, downloads)


def _group_into_day_blocks(
    quotes: DataFrame, key_cols: Sequence[str], num_tasks: int
) -> DataFrame:
    """Collect daily ``highs`` per key and block of days, with null for days without trades.

    Quotes are repartitioned before grouping, so a task holds the blocks of its own partition rather
    than those of an entire input split. The blocks distribute a hot symbol across many tasks.
    """
    day = unix_date("price_date")
    offset = pmod(day, lit(_BLOCK_DAYS))
    highs = (
        expr(f"max(IF(place = {n}, adjusted_close, NULL))") for n in range(_BLOCK_DAYS)
    )
    return (
        filter_traded_quotes(quotes)
        .withColumns({"first_day": day - offset, "place": offset})
        .repartition(num_tasks, *key_cols, "first_day")
        .groupBy(*key_cols, "first_day")
        .agg(array(*highs).alias("highs"))
    )


def rebase(quotes: DataFrame, downloads: DataFrame) -> RebaseResult:
    """Apply each symbol's price ``downloads``, oldest first, to its history in ``quotes``.

    The history is first scaled by the median price ratio on overlapping dates. Rows from a saved
    file have a null ``fetched_at`` and ``fetch_id`` and precede all API calls. Only the highest
    positive close per day is used. Both inputs are counted first, so they should be scans or
    materialized.
    """
    keys = ("symbol", "is_download", *RECENCY_COLUMNS)
    num_tasks = task_count_for_rows(
        quotes.sparkSession, quotes.count() + downloads.count()
    )
    new = _group_into_day_blocks(
        downloads.withColumn("is_download", lit(True)), keys, num_tasks
    )
    history = _group_into_day_blocks(quotes, ["symbol"], num_tasks)
    rebased = stage(
        new.unionByName(history, allowMissingColumns=True)
        .repartition(num_tasks, "symbol")
        .groupBy(*keys)
        .agg(collect_list(struct("first_day", "highs")).alias("blocks"))
        .sortWithinPartitions(*keys)
        .select(
            "symbol",
            "fetch_id",
            "blocks.first_day",
            flatten("blocks.highs").alias("highs"),
        )
        .mapInArrow(_rebase_partition, _RESULT_SCHEMA)
    ).withColumn("price_date", date_from_unix_date("day"))
    date_bounds = F.min("price_date").alias("first_date"), F.max("price_date").alias(
        "last_date"
    )
    return RebaseResult(
        rebased.filter(~col("is_gap")).select(
            "symbol", "price_date", "quoted_price", "price"
        ),
        rebased.filter("is_gap").groupBy("symbol", "fetch_id").agg(*date_bounds),
    )
