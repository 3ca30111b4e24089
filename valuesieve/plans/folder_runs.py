"""Runs that start from the two landing folders and the ticker CSV instead of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_trunc,
    lit,
    octet_length,
    sha2,
)

from valuesieve.functions.criteria import SCREEN_METRICS
from valuesieve.functions.files import symbol_from_file_name
from valuesieve.operators import universe
from valuesieve.operators.downloads import DOCUMENTS, PRICES
from valuesieve.operators.fundamentals import BuildMetrics, build_from_files
from valuesieve.operators.metrics import newer
from valuesieve.operators.periods import current_periods
from valuesieve.operators.screening import screen_years
from valuesieve.plans.landing import restore_landing_folders, restore_ticker_list
from valuesieve.plans.updates import append_fundamentals, period_store
from valuesieve.sources.folders import read_folder, with_file_contents
from valuesieve.sources.listing import list_symbol_files
from valuesieve.sources.manifests import index_folder
from valuesieve.sources.outputs import Outputs
from valuesieve.sources.table_folder import TableFolder
from valuesieve.sources.tables import (
    DOCUMENT_SUFFIX,
    PRICE_SUFFIX,
    SCHEMAS,
    read_raw_table,
)
from valuesieve.sources.tickers import read_ticker_list
from valuesieve.workspace import materialize, small_table, stage, run_concurrently

_FOLDERS = {
    DOCUMENTS: ("document_files", DOCUMENT_SUFFIX),
    PRICES: ("price_files", PRICE_SUFFIX),
}


def _restore_inputs(spark: SparkSession, data_dir: str, outputs: Outputs) -> list[str]:
    """Restore the document folder, price folder and ticker CSV from tables; return their paths."""
    folders = restore_landing_folders(spark, data_dir, outputs)
    return [*folders, restore_ticker_list(spark, data_dir, outputs)]


def index_folders(
    spark: SparkSession,
    document_folder: str,
    price_folder: str,
    csv_path: str | None = None,
) -> DataFrame:
    """Give both landing folders a manifest, or bring it up to date, and say what has changed.

    All other jobs then find the files through the manifests. With the ticker list at ``csv_path``,
    only its symbols' files are looked for, and neither folder is enumerated.
    """
    tickers = read_ticker_list(spark, csv_path) if csv_path else None

    def update_manifest(name: str, folder: str) -> DataFrame:
        _, suffix = _FOLDERS[name]
        path = concat("code", lit(suffix)).alias("path")
        expected_paths = (
            tickers.filter(~col("code").contains("/")).select(path)
            if csv_path
            else None
        )
        landed_at = date_trunc("second", "landed_at").alias("landed_at")
        files = index_folder(spark, folder, expected_paths)
        return files.select(
            lit(name).alias("folder"), "file_name", landed_at, "size", "change"
        )

    documents, prices = run_concurrently(
        spark,
        lambda: update_manifest(DOCUMENTS, document_folder),
        lambda: update_manifest(PRICES, price_folder),
    )
    return documents.union(prices)


def index_landing_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the landing folders and write the manifests that spare later jobs their listing."""
    return index_folders(
        spark, *restore_landing_folders(spark, data_dir, Outputs(spark, out_dir))
    )


def pack_folders(
    spark: SparkSession,
    document_folder: str,
    price_folder: str,
    csv_path: str,
    out_dir: str,
) -> DataFrame:
    """Pack two landing folders and a ticker CSV into input tables, which replace earlier ones.

    ``out_dir`` then serves as the data folder of other jobs. Returns an inventory of the packed
    files, empty and hidden ones included, with their digests and their symbols' listings. Files
    that cannot be read go to the table ``unreadable_files``.
    """
    outputs = Outputs(spark, out_dir)
    tickers = outputs.publish("tickers", read_ticker_list(spark, csv_path))
    listing_counts = tickers.groupBy(col("code").alias("symbol")).agg(
        count("*").alias("listings")
    )

    documents = read_folder(spark, document_folder).withColumn("folder", lit(DOCUMENTS))
    prices = read_folder(spark, price_folder).withColumn("folder", lit(PRICES))
    staged_df = stage(documents.union(prices))
    is_readable = col("read_error").isNull()
    outputs.publish(
        "unreadable_files",
        staged_df.filter(~is_readable).select("folder", "path", "read_error"),
    )

    def pack_folder(name: str) -> DataFrame:
        table, suffix = _FOLDERS[name]
        folder_df = staged_df.filter(is_readable & (col("folder") == name))
        outputs.publish(
            table,
            folder_df.select("file_name", "landed_at", "body"),
            cluster_by="file_name",
        )
        return read_raw_table(spark, out_dir, table).select(
            lit(name).alias("folder"),
            "file_name",
            symbol_from_file_name(col("file_name"), suffix).alias("symbol"),
            date_trunc("second", "landed_at").alias("landed_at"),
            octet_length("body").cast("bigint").alias("body_bytes"),
            sha2("body", 256).alias("body_sha256"),
        )

    files = materialize(pack_folder(DOCUMENTS).union(pack_folder(PRICES)))
    is_missing_symbol = col("symbol").isNull()
    symbol_files = files.filter(~is_missing_symbol).join(
        listing_counts, "symbol", "left"
    )
    inventory = files.filter(is_missing_symbol).unionByName(
        symbol_files, allowMissingColumns=True
    )
    return inventory.fillna({"listings": 0})


def pack_landing_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the landing folders and the ticker CSV, and pack them again without losing a file."""
    outputs = Outputs(spark, out_dir)
    return pack_folders(
        spark, *_restore_inputs(spark, data_dir, outputs), outputs.folder
    )


def update_and_screen(
    spark: SparkSession,
    document_folder: str,
    price_folder: str,
    csv_path: str,
    store_path: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Append new companies from the landing folders to a store, then screen its common stocks.

    The store is created if missing. If it is at ``<folder>/stored_periods``, all other jobs using
    that data folder read it. Files for symbols already stored are not opened. Skipped symbols are
    written to the ``update_rejects`` table, and stocks with a missing file to ``missing_stocks``.
    """
    outputs = Outputs(spark, out_dir)
    store = TableFolder(spark, store_path)
    if not store.exists():
        store.replace(
            small_table(spark, [], f"{SCHEMAS['stored_periods']}, origin STRING")
        )
    tickers = materialize(read_ticker_list(spark, csv_path))
    documents = list_symbol_files(spark, document_folder, DOCUMENT_SUFFIX)
    prices = list_symbol_files(spark, price_folder, PRICE_SUFFIX)
    non_empty_files = {
        DOCUMENTS: documents.filter("size > 0"),
        PRICES: prices.filter("size > 0"),
    }
    outputs.publish("missing_stocks", universe.missing_stocks(tickers, non_empty_files))

    stored_symbols = materialize(store.read().select("symbol").distinct())
    new_files = (
        with_file_contents(
            files.join(stored_symbols, "symbol", "left_anti"), folder
        ).select("symbol", "body")
        for files, folder in ((documents, document_folder), (prices, price_folder))
    )
    metrics = BuildMetrics(build_from_files(*new_files))
    outputs.publish("update_rejects", metrics.built.rejects)
    append_fundamentals(store, metrics.built.fundamentals)
    outputs.record(store_path, metrics.counts())

    screened_years = screen_years(current_periods(store.read()))
    passing_df = screened_years.withColumn(
        "is_latest", newer("period_end").isNull()
    ).filter("passes")
    columns = ("symbol", "period_end", "origin", "is_latest", *SCREEN_METRICS)
    stocks = universe.filter_common_stocks(passing_df.select(*columns), tickers)
    return outputs.publish("passing_years", stocks)


def update_and_screen_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the landing folders, add their new companies to the store, and screen the store."""
    outputs = Outputs(spark, out_dir)
    store = period_store(spark, data_dir, outputs)
    input_paths = _restore_inputs(spark, data_dir, outputs)
    return update_and_screen(spark, *input_paths, store.path, outputs.folder)
