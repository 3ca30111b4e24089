"""CSV reader for the market's ticker list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from valuesieve.sources.table_folder import CSV_READ_OPTIONS
from valuesieve.sources.tables import SCHEMAS

# Maps vendor CSV headers to the column names of the ``tickers`` table.
_VENDOR_HEADERS = {
    "Code": "code",
    "Name": "security_name",
    "Exchange": "exchange_code",
    "Currency": "currency",
    "Type": "security_type",
}
_REQUIRED_COLUMNS = {"code", "security_type"}


def read_ticker_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a ticker CSV by header name, as strings to preserve codes like ``NA`` or ``007``.

    The code and type columns are required; other missing columns are filled with nulls.
    """
    tickers = (
        spark.read.options(**CSV_READ_OPTIONS)
        .csv(path)
        .withColumnsRenamed(_VENDOR_HEADERS)
    )
    if missing := _REQUIRED_COLUMNS - set(tickers.columns):
        raise ValueError(f"The ticker list {path} lacks the columns {sorted(missing)}.")
    return tickers.to(StructType.fromDDL(SCHEMAS["tickers"]))
