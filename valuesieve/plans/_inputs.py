"""Readers for the two views of the stored periods that most analyses use as input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuesieve.operators.periods import current_periods
from valuesieve.operators.screening import screen_years
from valuesieve.sources.table_folder import TableFolder
from valuesieve.sources.tables import read_table


def read_periods(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Read the current row of each period from ``stored_periods``, or from any job's ``store``."""
    if store is None:
        return current_periods(read_table(spark, data_dir, "stored_periods"))
    table = TableFolder.open(spark, store)
    is_append_log = "row_id" in table.schema().names and not table.key
    return current_periods(table.read()) if is_append_log else table.read()


def read_years(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Read the current row of each stored year and add its metrics and screen flags."""
    return screen_years(read_periods(spark, data_dir, store))
