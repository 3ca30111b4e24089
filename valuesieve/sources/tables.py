"""Readers for the input tables, each stored as ``<table>.parquet`` (file or folder) in a data folder.

A job output named ``<table>`` in the same folder takes precedence, so the output folder of a pack
or update job can serve as the data folder for screens. Likewise, landed downloads override the
input files of their symbols, and merged or rebased prices override the raw quotes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat, lit, xxhash64
from pyspark.sql.types import StructType

from valuesieve.columns import AMOUNTS
from valuesieve.distributed.symbol_filters import SymbolFilter
from valuesieve.functions.files import symbol_from_file_name
from valuesieve.sources.filesystem import SharedPath
from valuesieve.sources.table_folder import TableFolder, with_join_hint

DOCUMENT_SUFFIX = ".json"
PRICE_SUFFIX = ".csv"
MERGED_PRICES = "day_prices"
REBASED_PRICES = "rebased_prices"
LANDED_DOCUMENTS = "landed_documents"
LANDED_PRICES = "landed_prices"
_LANDINGS = {
    "document_files": (LANDED_DOCUMENTS, DOCUMENT_SUFFIX),
    "price_files": (LANDED_PRICES, PRICE_SUFFIX),
}

_FILES_SCHEMA = "file_name STRING, landed_at TIMESTAMP, body STRING"
_RESPONSES_SCHEMA = (
    "fetch_id BIGINT, symbol STRING, fetched_at TIMESTAMP, http_status INT, body STRING"
)
SCHEMAS = {
    "tickers": (
        "code STRING, security_name STRING, exchange_code STRING, currency STRING, "
        "security_type STRING"
    ),
    "document_files": _FILES_SCHEMA,
    "price_files": _FILES_SCHEMA,
    "document_responses": _RESPONSES_SCHEMA,
    "price_responses": _RESPONSES_SCHEMA,
    "daily_prices": "symbol STRING, price_date DATE, adjusted_close DOUBLE, volume BIGINT",
    "stored_periods": (
        "row_id BIGINT, symbol STRING, frequency STRING, period_end DATE, filing_date DATE, "
        "currency_symbol STRING, loaded_at TIMESTAMP, price DOUBLE, eps DOUBLE, "
        + ", ".join(f"{amount} DOUBLE" for amount in AMOUNTS)
    ),
    "watchlists": "watchlist_id BIGINT, symbol STRING",
    "saved_screens": (
        "screen_id BIGINT, screen_name STRING, match_mode STRING, "
        "criteria ARRAY<STRUCT<metric: STRING, comparison: STRING, threshold: DOUBLE>>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, without applying downloads."""
    schema = StructType.fromDDL(SCHEMAS[name])
    if TableFolder(spark, f"{data_dir}/{name}").exists():
        return (
            TableFolder.open(spark, f"{data_dir}/{name}").read().select(*schema.names)
        )
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def to_quotes(day_prices: DataFrame) -> DataFrame:
    """Convert day prices to the ``daily_prices`` schema."""
    schema = StructType.fromDDL(SCHEMAS["daily_prices"])
    return day_prices.withColumnRenamed("price", "adjusted_close").to(schema)


def _open_existing_tables(
    spark: SparkSession, paths: Iterable[str]
) -> list[TableFolder]:
    return [
        TableFolder.open(spark, path)
        for path in paths
        if TableFolder(spark, path).exists()
    ]


def _read_files(
    spark: SparkSession, data_dir: str, name: str, landing_dir: str
) -> DataFrame:
    """Read a file table with landed downloads upserted, or all landed files if it is missing."""
    landing_name, suffix = _LANDINGS[name]
    landing_tables = _open_existing_tables(
        spark,
        dict.fromkeys([f"{landing_dir}/{landing_name}", f"{data_dir}/{landing_name}"]),
    )
    if not landing_tables:
        return read_raw_table(spark, data_dir, name)
    landed = landing_tables[0].read()
    file_columns = concat("symbol", lit(suffix)).alias("file_name"), "landed_at", "body"
    input_paths = table_path(data_dir, name), f"{data_dir}/{name}"
    if not any(SharedPath(spark, path).exists() for path in input_paths):
        return landed.dropna(subset="landed_at").select(*file_columns)
    downloaded = landed.dropna(subset="fetch_id").select(*file_columns)
    replaced_names = with_join_hint(downloaded.select("file_name"))
    unchanged = read_raw_table(spark, data_dir, name).join(
        replaced_names, "file_name", "left_anti"
    )
    return unchanged.union(downloaded)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, applying any downloads in the data folder.

    If both merged and rebased prices exist, the most recently written table is used.
    """
    if name in _LANDINGS:
        return _read_files(spark, data_dir, name, data_dir)
    if name == "daily_prices":
        paths = (f"{data_dir}/{table}" for table in (REBASED_PRICES, MERGED_PRICES))
        if price_tables := _open_existing_tables(spark, paths):
            return to_quotes(max(price_tables, key=TableFolder.written_at).read())
    return read_raw_table(spark, data_dir, name)


def row_count(spark: SparkSession, data_dir: str, name: str) -> int:
    """Count the rows returned by ``read_table``, or return 0 if the table does not exist."""
    overrides = (REBASED_PRICES, MERGED_PRICES) if name == "daily_prices" else ()
    paths = (
        f"{data_dir}/{table}"
        for table in (name, *overrides, *_LANDINGS.get(name, ())[:1])
    )
    if SharedPath(spark, table_path(data_dir, name)).exists() or _open_existing_tables(
        spark, paths
    ):
        return read_table(spark, data_dir, name).count()
    return 0


def fingerprint_input_files(df: DataFrame) -> str:
    """Hash the path, size and modification time of the input files of ``df`` (random if none)."""
    if not (paths := list(map(unquote, df.inputFiles()))):
        return uuid.uuid4().hex
    files = df.sparkSession.read.format("binaryFile").load(paths)
    return files.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def select_symbol_files(files: DataFrame, suffix: str, keep: str = "body") -> DataFrame:
    """Filter to files named ``<symbol><suffix>`` and select ``symbol`` and the ``keep`` column."""
    symbol = symbol_from_file_name(col("file_name"), suffix)
    return files.filter(symbol.isNotNull()).select(symbol.alias("symbol"), keep)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if it has far fewer partitions than there are cores.

    Text compresses so well that a single input split can take seconds to parse.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 4 * df.rdd.getNumPartitions() <= num_cores else df
    )


def read_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    only: DataFrame | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Read the ``symbol`` and ``body`` of every landed company document for parsing.

    ``only`` holds materialized, distinct symbols, which are pushed down as a file name filter.
    ``landing_dir`` is the location of landed downloads and defaults to the data folder.
    """
    files = _read_files(spark, data_dir, "document_files", landing_dir or data_dir)
    if only is not None:
        file_names = only.select(
            concat("symbol", lit(DOCUMENT_SUFFIX)).alias("file_name")
        )
        files = SymbolFilter(file_names, "file_name").rows(files)
    return ensure_parallelism(select_symbol_files(files, DOCUMENT_SUFFIX))
