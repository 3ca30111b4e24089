"""Shared temporary storage that survives executor loss."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from valuesieve.sources.filesystem import SharedPath

ROWS_PER_SHUFFLE_TASK = 1_000_000

_staged_paths: ContextVar[list[SharedPath]] = ContextVar("staged")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="valuesieve-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a unique path under the checkpoint directory."""
    return out_dir or f"{shared_folder(spark)}/valuesieve-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, truncating its lineage."""
    shared_folder(frame.sparkSession)
    # toDF assigns new expression IDs, avoiding ambiguous columns when joining back to the source.
    return frame.toDF(*frame.columns).checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet to allow column pruning and predicate pushdown.

    Files are written to a new staging directory, which is deleted when the application or the
    enclosing ``staging_scope`` exits.
    """
    return stage_parts(frame.sparkSession, [frame], frame.schema)


def stage_parts(
    spark: SparkSession, parts: Iterable[DataFrame], schema: StructType | str
) -> DataFrame:
    """Like ``stage``, but append each DataFrame in ``parts`` sequentially to one dataset."""
    staging_dir = output_folder(spark, None)
    staging_path = SharedPath(spark, staging_dir)
    staging_path.make_folder()
    staging_path.delete_on_exit()
    _staged_paths.get([]).append(staging_path)
    for part_df in parts:
        part_df.write.mode("append").parquet(staging_dir)
    return spark.read.schema(schema).parquet(staging_dir)


@contextmanager
def staging_scope() -> Iterator[None]:
    """On exit, delete staging directories created in the block. Intended for long-running jobs."""
    token = _staged_paths.set([])
    try:
        yield
    finally:
        for staging_path in _staged_paths.get():
            staging_path.delete()
        _staged_paths.reset(token)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in concurrent threads to improve core utilization."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, with_session(step)) for step in steps
        ]
    return [future.result() for future in futures]


def default_task_count(spark: SparkSession) -> int:
    """Return the task count to use when the data size is not yet known."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a shuffle task count that keeps per-task memory low when aggregating narrow rows.

    Spark sizes tasks by compressed bytes, but a quote is roughly 20 times larger in a hash table
    than on disk.
    """
    return max(
        math.ceil(row_count / ROWS_PER_SHUFFLE_TASK),
        spark.sparkContext.defaultParallelism,
    )


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so Spark can scan it without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
