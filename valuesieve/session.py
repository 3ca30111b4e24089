"""Spark session configuration shared by the CLI, tests and benchmarks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from valuesieve.sources.filesystem import SharedPath

# Compressed input expands about 10x as shuffle rows, which each task should sort without spilling.
INPUT_BYTES_PER_SHUFFLE_TASK = 32 << 20
MAX_SHUFFLE_TASKS = 200_000

# Favour batch throughput over short GC pauses, and reserve extra memory for generated code.
_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:InitialRAMPercentage=10",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
)

SETTINGS = {
    "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Shuffled prices compress so well that the default 1 MB minimum would leave cores idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # AQE renders the full plan for the Spark UI on every update, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The default batch of 4096 rows would hold up to 800 MB of document bodies per task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Capturing the Python call site of every Column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.dataFrameQueryContext.enabled": "false",
    # A single build generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Isolation gives each stream's cloned session its own class loader, forcing full recompilation.
    "spark.sql.artifact.isolation.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned Spark session. Jobs produce the same results with any other session."""
    builder = SparkSession.builder.appName("valuesieve").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_path: str) -> None:
    """Set the shuffle partition count based on input size, unless it is already configured."""
    config_key = "spark.sql.shuffle.partitions"
    source = SharedPath(spark, input_path)
    if spark.conf.get(config_key, None) is None and source.exists():
        num_partitions = min(
            source.total_bytes() // INPUT_BYTES_PER_SHUFFLE_TASK, MAX_SHUFFLE_TASKS
        )
        spark.conf.set(
            config_key, max(num_partitions, spark.sparkContext.defaultParallelism)
        )
