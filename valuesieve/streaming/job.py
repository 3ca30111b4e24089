"""Base class for streaming jobs: checkpointing, state store settings and idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from valuesieve.sources.outputs import Outputs
from valuesieve.sources.table_folder import TableFolder
from valuesieve.workspace import staging_scope

# State is unbounded without a watermark, so store it on disk instead of on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set on the session, while a query starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for jobs that update the tables in an output folder from a stream.

    Spark replays a micro-batch if the job stopped before committing it. For idempotency, every
    write is tagged with its batch id, and a replayed write overwrites the earlier one.
    """

    output_mode = "append"
    settings: Mapping[str, str] = STATE_SETTINGS
    batches_per_compaction = 100

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.outputs = Outputs(spark, out_dir)
        self._tables: list[TableFolder] = []

    def table(self, name: str, **layout: Any) -> TableFolder:
        """Register and return an output table. Keyed tables are compacted periodically."""
        self._tables.append(self.outputs.table(name, **layout))
        return self._tables[-1]

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job with ``trigger`` options, e.g. ``processingTime="1 minute"``."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                self.outputs.path(f"checkpoints/{type(self).__name__}"),
            )
            .foreachBatch(self._apply)
        )
        spark = stream.sparkSession
        settings = dict(self.settings)
        if spark.sparkContext.master.startswith("local"):
            # Stateful partitions are never coalesced, and the default 200 is too many locally.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with _temporary_defaults(spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.batches_per_compaction == 0:
            for table in self._tables:
                if table.key:
                    table.compact()
        with staging_scope():
            self.write_batch(batch, batch_id)
