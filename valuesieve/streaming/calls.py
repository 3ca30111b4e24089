"""Streaming jobs over both download logs, combined by ``downloads.union_call_logs``."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    unix_micros,
    unix_seconds,
)

from valuesieve.functions.conversion import to_utc_date
from valuesieve.operators.downloads import (
    CALL_BUDGET,
    DOCUMENTS,
    PRICES,
    union_call_logs,
)
from valuesieve.streaming.inbox import stream_table
from valuesieve.streaming.job import StreamJob

PAIRING_SECONDS = 3600
_SLOT_SECONDS = 12 * PAIRING_SECONDS


def _deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate calls, regardless of how far apart the duplicates arrive.

    Streaming deduplication shuffles every row, so each task drops its local duplicates first.
    This prevents a heavily redelivered call from skewing one task.
    """

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return calls.mapInArrow(deduplicate_locally, calls.schema).dropDuplicates(
        ["dataset", "fetch_id"]
    )


class DownloadBudget(StreamJob):
    """Counts distinct calls and failures per UTC day and tracks the remaining daily budget."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, out_dir: str | None = None, budget: int = CALL_BUDGET
    ) -> None:
        super().__init__(spark, out_dir)
        self.budget = budget
        self.days = self.table("daily_calls", key=("call_date",))

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            _deduplicate_calls(stream)
            .groupBy(to_utc_date(col("fetched_at")).alias("call_date"))
            .agg(
                count_if(col("dataset") == DOCUMENTS).alias("document_calls"),
                count_if(col("dataset") == PRICES).alias("price_calls"),
                count_if(~col("succeeded")).alias("failed_calls"),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        remaining_budget = self.budget - col("document_calls") - col("price_calls")
        self.days.add(batch.withColumn("budget_left", remaining_budget), batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


class PairedDownloads(StreamJob):
    """Joins a symbol's successful document and price calls that are at most an hour apart.

    The join key includes the symbol and a 12-hour time bucket, so only nearby calls are compared
    and only document calls near a boundary are replicated to two buckets. Price calls are also
    salted with ``ways`` values, since continuous polling can make any symbol a hot key.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str | None = None, ways: int = 8
    ) -> None:
        super().__init__(spark, out_dir)
        self.ways = ways
        self.pairs = self.table("paired_downloads")

    def transform(self, stream: DataFrame) -> DataFrame:
        def get_successful_calls(dataset: str, prefix: str) -> DataFrame:
            calls = stream.filter(col("succeeded") & (col("dataset") == dataset))
            unique_calls = _deduplicate_calls(calls).select(
                "symbol", "fetch_id", "fetched_at"
            )
            return unique_calls.toDF("symbol", f"{prefix}_fetch_id", f"{prefix}_at")

        def to_bucket(timestamp_col: str, offset_seconds: int = 0) -> Column:
            return floor((unix_seconds(timestamp_col) + offset_seconds) / _SLOT_SECONDS)

        buckets = array(
            to_bucket("document_at", -PAIRING_SECONDS),
            to_bucket("document_at", PAIRING_SECONDS),
        )
        documents = (
            get_successful_calls(DOCUMENTS, "document")
            .withColumn("slot", explode(array_distinct(buckets)))
            .withColumn("way", explode(lit(list(range(self.ways)))))
        )
        prices = get_successful_calls(PRICES, "price").withColumns(
            {
                "slot": to_bucket("price_at"),
                "way": pmod(F.hash("price_fetch_id"), self.ways),
            }
        )
        gap_micros = F.abs(unix_micros("document_at") - unix_micros("price_at"))
        ready_at = greatest("document_at", "price_at").alias("ready_at")
        return (
            documents.join(prices, ["symbol", "slot", "way"])
            .filter(gap_micros <= PAIRING_SECONDS * 1_000_000)
            .select("document_fetch_id", "price_fetch_id", "symbol", ready_at)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.pairs.add(batch, batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read()


def _process_download_logs(job: StreamJob, data_dir: str) -> DataFrame:
    documents = stream_table(job.outputs, data_dir, "document_responses")
    prices = stream_table(job.outputs, data_dir, "price_responses")
    return job.drain(union_call_logs(documents, prices))


def stream_download_budget(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    budget: int = CALL_BUDGET,
) -> DataFrame:
    """Track each day's download calls and failures against the daily budget."""
    return _process_download_logs(DownloadBudget(spark, out_dir, budget), data_dir)


def stream_paired_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Signal that a symbol is ready to build when both its downloads succeed within an hour."""
    return _process_download_logs(PairedDownloads(spark, out_dir), data_dir)
