"""Sets of symbols: listed, on watchlists, landed and pending download."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
    struct,
)

from valuesieve.distributed.ranking import with_rank
from valuesieve.functions.files import file_stem
from valuesieve.operators.downloads import CALL_BUDGET, DOCUMENTS, PRICES

# The only security type that is downloaded and screened.
COMMON_STOCK = "Common Stock"


def get_common_stocks(tickers: DataFrame, *aggs: Column) -> DataFrame:
    """Return each common stock's ``symbol``, number of ``listings`` and any extra ``aggs``."""
    listed = tickers.filter(
        (col("security_type") == COMMON_STOCK) & col("code").isNotNull()
    )
    return listed.groupBy(col("code").alias("symbol")).agg(
        count("*").alias("listings"), *aggs
    )


def filter_common_stocks(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Keep the rows whose symbol is a common stock, without duplicating them per listing."""
    return df.join(get_common_stocks(tickers).select("symbol"), "symbol")


def get_watchlist_symbols(watchlists: DataFrame) -> DataFrame:
    """Return each watchlist ``symbol`` with the number of watchlists that contain it."""
    entries = watchlists.filter(col("symbol").isNotNull())
    return entries.groupBy("symbol").agg(
        count_distinct("watchlist_id").alias("watchlist_count")
    )


def summarise_landed_files(files: DataFrame) -> DataFrame:
    """Return file count, total size and latest landing time per symbol, regardless of content."""
    size = col("size") if "size" in files.columns else octet_length("body")
    return files.groupBy(file_stem(col("file_name")).alias("symbol")).agg(
        count("*").alias("file_count"),
        F.sum(size).alias("total_bytes"),
        F.max("landed_at").alias("last_landed_at"),
    )


def _drop_empty_files(files: DataFrame) -> DataFrame:
    """Return the symbols of non-empty files, since a failed download leaves an empty file."""
    return files.filter(col("body") != "").select("symbol")


def missing_stocks(tickers: DataFrame, existing: Mapping[str, DataFrame]) -> DataFrame:
    """For each ``dataset``, return the common stocks missing from its ``existing`` symbols."""
    stocks = get_common_stocks(tickers).select("symbol")
    missing_dfs = (
        stocks.join(symbols, "symbol", "left_anti").select(
            lit(name).alias("dataset"), "symbol"
        )
        for name, symbols in existing.items()
    )
    return reduce(DataFrame.union, missing_dfs)


def download_plan(
    tickers: DataFrame,
    documents: DataFrame,
    price_files: DataFrame,
    quotes: DataFrame,
    budget: int = CALL_BUDGET,
) -> DataFrame:
    """Plan up to ``budget`` API calls for missing common stocks: documents first, then by symbol."""
    existing = {
        DOCUMENTS: _drop_empty_files(documents),
        PRICES: _drop_empty_files(price_files)
        .union(quotes.select("symbol"))
        .distinct(),
    }
    sort_key = struct(col("dataset") != DOCUMENTS, "symbol")
    calls = with_rank(
        missing_stocks(tickers, existing), "call_no", sort_key, spread_by="symbol"
    )
    return calls.filter(col("call_no") <= budget)


def compute_symbol_coverage(
    tickers: DataFrame, documents: DataFrame, quotes: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute listing, document, price and stored period coverage for each symbol in any input."""
    sources = (
        tickers.filter(col("code").isNotNull()).select(
            col("code").alias("symbol"),
            lit(True).alias("listed"),
            (col("security_type") == COMMON_STOCK).alias("common"),
        ),
        documents.select("symbol", (col("body") != "").alias("landed")),
        quotes.select("symbol", "price_date").distinct(),
        periods.select("symbol", "period_end"),
    )

    def any_true(flag_col: str) -> Column:
        return count_if(flag_col) > 0

    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)
        .groupBy("symbol")
        .agg(
            any_true("listed").alias("is_listed"),
            any_true("common").alias("is_common_stock"),
            any_true("landed").alias("has_document"),
            count("price_date").alias("price_days"),
            F.max("price_date").alias("last_price_date"),
            count("period_end").alias("stored_count"),
            F.max("period_end").alias("last_period_end"),
        )
        .withColumn("awaits_build", col("has_document") & (col("stored_count") == 0))
    )
