"""Jobs around the landing folders: what to download, storing downloads and reading them back."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2

from valuesieve.functions.conversion import to_utc_date
from valuesieve.operators import downloads, freshness, universe
from valuesieve.plans._inputs import read_periods
from valuesieve.sources.csv_series import to_csv_series
from valuesieve.sources.documents import inspect_documents
from valuesieve.sources.folders import read_symbol_files, unpack_files
from valuesieve.sources.listing import filter_symbol_files
from valuesieve.sources.outputs import Outputs
from valuesieve.sources.price_text import (
    CLOSE_HEADER,
    DATE_HEADER,
    split_price_files,
    price_rejects,
    parse_price_rows,
)
from valuesieve.sources.table_folder import TableFolder
from valuesieve.sources.tables import (
    DOCUMENT_SUFFIX,
    LANDED_DOCUMENTS,
    LANDED_PRICES,
    PRICE_SUFFIX,
    read_raw_table,
    read_documents,
    read_table,
    select_symbol_files,
)
from valuesieve.sources.tickers import read_ticker_list
from valuesieve.workspace import materialize, stage, run_concurrently


def restore_folder(
    spark: SparkSession, data_dir: str, table: str, outputs: Outputs
) -> str:
    """Unpack a table of files into a new landing folder among the outputs; return its path."""
    folder = outputs.path(f"{table}-{uuid.uuid4().hex[:12]}")
    return unpack_files(read_table(spark, data_dir, table), folder)


def restore_landing_folders(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> list[str]:
    """Restore the document and price folders concurrently and return their paths."""
    return run_concurrently(
        spark,
        lambda: restore_folder(spark, data_dir, "document_files", outputs),
        lambda: restore_folder(spark, data_dir, "price_files", outputs),
    )


def restore_ticker_list(spark: SparkSession, data_dir: str, outputs: Outputs) -> str:
    """Write the packed ticker list as CSV under ``outputs`` and return its path."""
    ticker_list = outputs.table("ticker_list", file_format="csv")
    ticker_list.replace(read_table(spark, data_dir, "tickers"))
    return ticker_list.live_writes()[0]


def store_ticker_list(
    spark: SparkSession, csv_path: str, out_dir: str | None = None
) -> DataFrame:
    """Write the common stocks from the ticker CSV at ``csv_path`` to the ``universe`` table."""
    stocks = universe.get_common_stocks(read_ticker_list(spark, csv_path))
    return Outputs(spark, out_dir).publish("universe", stocks)


def load_ticker_universe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the distinct common-stock symbols with their listing counts.

    The packed ticker list is restored as CSV and then loaded like any vendor's list.
    """
    outputs = Outputs(spark, out_dir)
    return store_ticker_list(
        spark, restore_ticker_list(spark, data_dir, outputs), outputs.folder
    )


def plan_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: int = downloads.CALL_BUDGET,
) -> DataFrame:
    """Write a numbered plan of API calls to fetch missing common-stock data, within ``budget``.

    This job makes no API calls; a downloader consumes the ``download_plan`` table.
    """
    plan = universe.download_plan(
        read_table(spark, data_dir, "tickers"),
        select_symbol_files(
            read_table(spark, data_dir, "document_files"), DOCUMENT_SUFFIX
        ),
        select_symbol_files(read_table(spark, data_dir, "price_files"), PRICE_SUFFIX),
        read_table(spark, data_dir, "daily_prices"),
        budget,
    )
    return Outputs(spark, out_dir).publish("download_plan", plan)


def plan_refreshes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    today: dt.date | None = None,
    budget: int = downloads.CALL_BUDGET,
) -> DataFrame:
    """Write a numbered plan of API calls for stored companies likely to have filed a new quarter.

    ``today`` defaults to the latest download date, so the plan is independent of the system clock.
    """
    # Failed downloads leave empty files, so exclude them.
    files = read_table(spark, data_dir, "document_files").filter(col("body") != "")
    landed_files = select_symbol_files(files, DOCUMENT_SUFFIX, keep="landed_at")
    successful_df = read_table(spark, data_dir, "document_responses").filter(
        downloads.is_successful()
    )
    fetches = materialize(
        successful_df.select("symbol", "fetched_at").union(landed_files)
    )
    today = today or fetches.agg(to_utc_date(F.max("fetched_at"))).first()[0]
    plan = freshness.refresh_plan(read_periods(spark, data_dir), fetches, today, budget)
    return Outputs(spark, out_dir).publish("refresh_plan", plan)


def list_landed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symbols that have files in each landing folder, whatever these hold."""
    tables_by_folder = {
        downloads.DOCUMENTS: "document_files",
        downloads.PRICES: "price_files",
    }
    summaries = (
        universe.summarise_landed_files(read_table(spark, data_dir, table)).select(
            lit(folder).alias("folder"), "*"
        )
        for folder, table in tables_by_folder.items()
    )
    return reduce(DataFrame.union, summaries)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and record counts of each landed document."""
    return inspect_documents(read_documents(spark, data_dir))


def scan_price_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the saved price history files into rows. Headers may differ between files.

    Invalid files and lines are written to the ``price_file_rejects`` table.
    """
    outputs = Outputs(spark, out_dir)
    folder = restore_folder(spark, data_dir, "price_files", outputs)
    files = read_symbol_files(spark, folder, PRICE_SUFFIX)
    lines = stage(split_price_files(files))
    outputs.publish("price_file_rejects", price_rejects(lines))
    return parse_price_rows(lines)


def _extract_price_rows(outputs: Outputs, responses: DataFrame) -> DataFrame:
    lines = stage(
        downloads.parse_price_response_lines(responses.dropDuplicates(["fetch_id"]))
    )
    outputs.publish("price_response_rejects", price_rejects(lines))
    return parse_price_rows(lines).drop("http_status")


def parse_price_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate price responses and parse the successful ones into rows, dropping footer lines.

    Failed calls, invalid bodies and undated lines are written to ``price_response_rejects``.
    """
    return _extract_price_rows(
        Outputs(spark, out_dir), read_table(spark, data_dir, "price_responses")
    )


def get_landing_table(outputs: Outputs, name: str) -> TableFolder:
    """Return the table of each symbol's ``body``, ``landed_at`` and source API call, if any.

    A download supersedes a file and any older download. Jobs that use ``outputs`` as their data
    folder read this table instead of the files.
    """
    return outputs.table(
        name, key=("symbol",), newest_by=downloads.RECENCY_COLUMNS, cluster_by="symbol"
    )


def upsert_landing_table(table: TableFolder, updates_df: DataFrame) -> None:
    """Upsert files (identified by ``landed_at``) or downloads, without rewriting other symbols."""
    if "landed_at" in updates_df.columns:
        updates_df = updates_df.withColumns(downloads.null_recency_columns())
    else:
        updates_df = updates_df.withColumn("landed_at", col("fetched_at"))
    if table.exists():
        table.compact_if_costly()
    table.add(
        updates_df.select("symbol", "body", "landed_at", *downloads.RECENCY_COLUMNS)
    )


def _filter_pending_responses(latest_df: DataFrame, table: TableFolder) -> DataFrame:
    return (
        downloads.drop_superseded(latest_df, table.read(), again=False)
        if table.exists()
        else latest_df
    )


def land_document_responses(outputs: Outputs, responses: DataFrame) -> None:
    """Upsert each symbol's latest successful download verbatim, and record the failed calls."""
    table = get_landing_table(outputs, LANDED_DOCUMENTS)
    outputs.publish("failed_document_calls", downloads.failed_calls(responses))
    latest_df = downloads.latest_per_symbol(responses.filter(downloads.is_successful()))
    upsert_landing_table(table, _filter_pending_responses(latest_df, table))


def land_price_responses(outputs: Outputs, responses: DataFrame) -> None:
    """Upsert each symbol's latest valid download as a price CSV, and record the rejects."""
    table = get_landing_table(outputs, LANDED_PRICES)
    prices = _extract_price_rows(outputs, responses)
    latest_df = downloads.latest_per_symbol(
        prices.select("symbol", *downloads.RECENCY_COLUMNS).distinct()
    )
    pending_df = prices.join(
        _filter_pending_responses(latest_df, table).select("fetch_id"),
        "fetch_id",
        "left_semi",
    )
    pending_df = pending_df.withColumnsRenamed(
        {"price_date": DATE_HEADER, "adjusted_close": CLOSE_HEADER}
    )
    upsert_landing_table(
        table, to_csv_series(pending_df, DATE_HEADER, [DATE_HEADER, CLOSE_HEADER])
    )


def land_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace each landed document with its symbol's latest successful download, verbatim.

    Failed calls leave the store unchanged and are written to the ``failed_document_calls`` table.
    An older response never overwrites a newer one, even across runs. Returns the size, SHA-256
    and source fetch ID of every stored document.
    """
    outputs = Outputs(spark, out_dir)
    store = get_landing_table(outputs, LANDED_DOCUMENTS)
    if not store.exists():
        files = read_raw_table(spark, data_dir, "document_files")
        upsert_landing_table(store, filter_symbol_files(files, DOCUMENT_SUFFIX))
    land_document_responses(outputs, read_table(spark, data_dir, "document_responses"))
    return store.read().select(
        "symbol",
        "fetch_id",
        octet_length("body").cast("bigint").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )


def land_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each symbol's latest valid price download as its CSV history, by descending date.

    Symbols with no valid download, or with a newer one from an earlier run, keep their history.
    Returns all histories as read back from the table.
    """
    outputs = Outputs(spark, out_dir)
    land_price_responses(outputs, read_table(spark, data_dir, "price_responses"))
    histories = (
        get_landing_table(outputs, LANDED_PRICES).read().select("symbol", "body")
    )
    return parse_price_rows(split_price_files(histories))
