"""Streaming jobs that update fundamentals from landed or downloaded company documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, inline_outer, struct

from valuesieve.columns import DAY_KEY, HEADLINE_COLUMNS, PERIOD_KEY
from valuesieve.distributed.symbol_filters import only_symbols
from valuesieve.functions.conversion import finite_or_null
from valuesieve.functions.ratios import EQUITY
from valuesieve.operators import downloads
from valuesieve.operators.fundamentals import BuildMetrics, build
from valuesieve.sources.outputs import Outputs
from valuesieve.sources.table_folder import TableFolder
from valuesieve.sources.tables import (
    DOCUMENT_SUFFIX,
    fingerprint_input_files,
    read_table,
    select_symbol_files,
)
from valuesieve.streaming.inbox import stream_table
from valuesieve.streaming.job import StreamJob
from valuesieve.workspace import materialize


def _price_histories(quotes: DataFrame, outputs: Outputs) -> TableFolder:
    """Return a table of each symbol's highest close per day, rebuilt if the quotes changed."""
    # Keep quotes with a null date, since they still show that a symbol has price data.
    max_close = F.max(finite_or_null(col("adjusted_close"))).alias("adjusted_close")
    days = collect_list(struct("price_date", "adjusted_close")).alias("days")
    histories = quotes.groupBy(*DAY_KEY).agg(max_close).groupBy("symbol").agg(days)
    return outputs.seeded(
        f"price_histories-{fingerprint_input_files(quotes)}",
        histories,
        cluster_by="symbol",
    )


class DocumentBuilder(StreamJob):
    """Appends fundamentals for each landed file. Stateless, since each file name arrives once.

    Each batch reads only the row groups that contain the price histories of its symbols.
    """

    def __init__(self, quotes: DataFrame, out_dir: str | None = None) -> None:
        super().__init__(quotes.sparkSession, out_dir)
        self.histories = _price_histories(quotes, self.outputs)
        self.fundamentals = self.table("streamed_fundamentals")
        self.rejects = self.table("streamed_build_rejects")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        documents = select_symbol_files(batch, DOCUMENT_SUFFIX)
        histories = only_symbols(
            self.histories.read(), materialize(documents.select("symbol"))
        )
        build_result = build(
            documents, materialize(histories.select("symbol", inline("days")))
        )
        metrics = BuildMetrics(build_result)
        self.rejects.add(metrics.built.rejects, batch_id)
        self.fundamentals.add(metrics.built.fundamentals, batch_id)
        self.outputs.record(
            self.fundamentals.path, {"batch_id": batch_id} | metrics.counts()
        )

    def result(self) -> DataFrame:
        return self.fundamentals.read()


class PeriodRefresher(StreamJob):
    """Replaces each symbol's periods with those from its latest valid document response."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        super().__init__(spark, out_dir)
        self.periods = self.table(
            "downloaded_periods", key=("symbol",), newest_by=downloads.RECENCY_COLUMNS
        )
        self.rejects = self.table("streamed_document_rejects")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        checked = materialize(downloads.check_document_responses(batch))
        self.rejects.add(downloads.get_rejected_calls(checked), batch_id)
        # A document with no periods yields a tombstone row that replaces the symbol's older rows.
        periods = inline_outer("periods")
        updates = downloads.latest_valid_responses(checked).select(
            "symbol", *downloads.RECENCY_COLUMNS, periods
        )
        self.periods.add(updates, batch_id)

    def result(self) -> DataFrame:
        return self.periods.read().filter(col("period_end").isNotNull())


def stream_build_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build fundamentals as documents land, adding each company to the table exactly once."""
    job = DocumentBuilder(read_table(spark, data_dir, "daily_prices"), out_dir)
    fundamentals = job.drain(stream_table(job.outputs, data_dir, "document_files"))
    return fundamentals.select(*HEADLINE_COLUMNS)


def stream_refresh_periods(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh each company's periods from its latest valid download, regardless of arrival order."""
    job = PeriodRefresher(spark, out_dir)
    periods = job.drain(stream_table(job.outputs, data_dir, "document_responses"))
    value_columns = ("eps", "net_income", "dividends_paid", EQUITY)
    return periods.select(
        *PERIOD_KEY, "fetch_id", "filing_date", "fiscal_quarter", *value_columns
    )
