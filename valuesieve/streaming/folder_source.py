"""A landing folder as a stream of its files.

Spark's file streams would miss empty and hidden files, forget late ones, and list and remember all
names in the driver. This source lists in the executors and relies on no clock of the file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuesieve.sources.listing import (
    PATH_SCHEMA,
    describe_files,
    find_manifest,
    list_top_level_paths,
)


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream with the ``list_folder`` schema that emits every file at least once.

    If the folder has a manifest, its new entries are streamed. Otherwise the folder is relisted on
    each trigger, and a replayed batch may contain extra files. Consumers must track seen files.
    """
    if manifest := find_manifest(spark, folder):
        paths = (
            spark.readStream.schema(PATH_SCHEMA)
            .option("maxFileAge", "36500d")
            .parquet(manifest)
        )
    else:
        triggers = spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        paths = list_top_level_paths(triggers, folder)
    return describe_files(paths.select("path"), folder)
