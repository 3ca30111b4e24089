"""Jobs that publish stored data in read-optimised layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, quarter, unix_date, year

from valuesieve.columns import DAY_KEY, PERIOD_KEY, STORED_FIGURES
from valuesieve.distributed.symbol_filters import only_symbols
from valuesieve.operators import daily
from valuesieve.operators.history import build_version_history
from valuesieve.operators.periods import current_periods
from valuesieve.operators.prices import day_prices
from valuesieve.operators.universe import get_watchlist_symbols
from valuesieve.sources.csv_series import to_csv_series, parse_csv_series
from valuesieve.sources.outputs import Outputs
from valuesieve.sources.table_folder import TableFolder
from valuesieve.sources.tables import read_table, row_count
from valuesieve.workspace import materialize, task_count_for_rows, run_concurrently

FUNDAMENTALS_STORE = "fundamentals_store"
PRICE_STORE = "price_store"
MIN_BUCKETS = 4
# When the two stores are joined, one task sorts an entire bucket across all quarter partitions.
ROWS_PER_BUCKET = 4_000_000


def _bucket_count(spark: SparkSession, data_dir: str) -> int:
    """Return a power-of-two bucket count sized for the larger store, so both stores share it."""
    max_rows = max(
        row_count(spark, data_dir, name) for name in ("daily_prices", "stored_periods")
    )
    return max(1 << (max_rows // ROWS_PER_BUCKET).bit_length(), MIN_BUCKETS)


def _publish_by_quarter(
    outputs: Outputs,
    table_name: str,
    rows: DataFrame,
    day: str,
    prefix: str,
    buckets: int,
) -> DataFrame:
    """Write calendar year and quarter partitions, each with one file per symbol bucket.

    Queries for one stock read only its bucket. Spark sorts buckets in ascending order only, so the
    negated epoch day ``newest_first`` is stored as the sort key for each symbol's rows.
    """
    partition_columns = {f"{prefix}_year": year(day), f"{prefix}_quarter": quarter(day)}
    rows = rows.withColumns({"newest_first": -unix_date(day), **partition_columns})
    layout = {
        "partition_by": tuple(partition_columns),
        "buckets": buckets,
        "sort_by": ("newest_first",),
    }
    return outputs.publish(table_name, rows, **layout)


def publish_fundamentals_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Compact the append-only periods into a store for queries by symbol, year and quarter."""
    superseded_count = (count("*") - 1).alias("superseded")
    current_df = current_periods(
        read_table(spark, data_dir, "stored_periods"), superseded_count
    )
    outputs = Outputs(spark, out_dir)
    buckets = buckets or _bucket_count(spark, data_dir)
    store = _publish_by_quarter(
        outputs, FUNDAMENTALS_STORE, current_df, "period_end", "period", buckets
    )
    value_columns = ("row_id", "superseded", "price", "eps", "net_income")
    return store.select(*PERIOD_KEY, "period_year", "period_quarter", *value_columns)


def publish_price_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Publish one price per symbol and day, for queries by symbol, year and quarter.

    Quotes with a null date are written to the ``undated_quotes`` table.
    """
    outputs, buckets = Outputs(spark, out_dir), buckets or _bucket_count(
        spark, data_dir
    )
    quotes = read_table(spark, data_dir, "daily_prices")
    repartitioned_df = quotes.repartition(
        task_count_for_rows(spark, quotes.count()), *DAY_KEY
    )
    prices = day_prices(repartitioned_df, count("*").alias("quote_rows"))
    store, _ = run_concurrently(
        spark,
        lambda: _publish_by_quarter(
            outputs, PRICE_STORE, prices, "price_date", "price", buckets
        ),
        lambda: outputs.publish(
            "undated_quotes", quotes.filter(col("price_date").isNull())
        ),
    )
    return store.select(*DAY_KEY, "price_year", "price_quarter", "price", "quote_rows")


def bands_from_stores(
    spark: SparkSession, store_dir: str, symbol: str | None = None
) -> DataFrame:
    """Compare each stock's latest P/E and P/B with its own history, optionally for one symbol.

    Uses a bucketed join of the two published stores. Filtering on a symbol reads only its bucket.
    """
    paths = (f"{store_dir}/{name}" for name in (FUNDAMENTALS_STORE, PRICE_STORE))
    symbol_filter = lit(True) if symbol is None else col("symbol") == symbol
    periods, prices = (
        TableFolder.open(spark, path).read().filter(symbol_filter) for path in paths
    )
    return daily.compute_valuation_bands(periods, prices)


def valuation_bands(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish both stores and use them to compute each stock's historical valuation bands."""
    folder = Outputs(spark, out_dir).folder
    buckets = _bucket_count(spark, data_dir)
    run_concurrently(
        spark,
        lambda: publish_fundamentals_store(spark, data_dir, folder, buckets),
        lambda: publish_price_store(spark, data_dir, folder, buckets),
    )
    return bands_from_stores(spark, folder)


def read_symbol_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each stock's periods as a CSV time series and read back those of watchlist symbols."""
    store = Outputs(spark, out_dir).table("symbol_tables", cluster_by="symbol")
    periods = current_periods(read_table(spark, data_dir, "stored_periods"))
    store.replace(to_csv_series(periods, "period_end"))
    watchlist = materialize(
        get_watchlist_symbols(read_table(spark, data_dir, "watchlists"))
    )
    series = only_symbols(store.read(), watchlist)
    return parse_csv_series(series, periods.schema.toDDL()).select(
        *PERIOD_KEY, *STORED_FIGURES
    )


def store_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the version history of each stored period, with validity intervals (SCD Type 2)."""
    history = build_version_history(read_table(spark, data_dir, "stored_periods"))
    published_df = Outputs(spark, out_dir).publish("period_history", history)
    version_columns = ("version_no", "row_id", "valid_from", "valid_to", "copies")
    return published_df.select(
        *PERIOD_KEY, *version_columns, "price", "eps", "net_income"
    )
