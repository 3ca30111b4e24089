"""Fundamentals that follow the two landing folders as files arrive in them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, crc32, lit, max_by, struct, when

from valuesieve.columns import YEARLY
from valuesieve.operators.fundamentals import BuildMetrics, build_from_files
from valuesieve.operators.screening import with_screen_flags
from valuesieve.plans.builds import prepare_for_csv
from valuesieve.sources.documents import OK, UNREADABLE_DOCUMENT
from valuesieve.sources.folders import deliver_files, with_file_contents
from valuesieve.sources.listing import FILE_VERSION_COLUMNS, filter_symbol_files
from valuesieve.sources.outputs import Outputs
from valuesieve.sources.price_text import MISSING_COLUMNS, UNREADABLE_PRICES
from valuesieve.sources.table_folder import TableFolder
from valuesieve.sources.tables import DOCUMENT_SUFFIX, PRICE_SUFFIX, read_table
from valuesieve.streaming.folder_source import watch_folder
from valuesieve.streaming.inbox import MIN_BATCHES
from valuesieve.streaming.job import StreamJob
from valuesieve.workspace import materialize, run_concurrently

BUILT = "built"
_SUFFIXES = {"document": DOCUMENT_SUFFIX, "prices": PRICE_SUFFIX}


def _outcome() -> Column:
    document_status = col("verdict")
    price_status = col("price_verdict")
    return (
        when(document_status.isNull(), "awaits_document")
        .when(document_status != OK, document_status)
        .when(price_status.isNull(), "awaits_prices")
        .when(price_status == MISSING_COLUMNS, "bad_price_file")
        .when(price_status != OK, price_status)
        .otherwise(BUILT)
    )


def _has_read_error() -> Column:
    """Return whether the outcome was caused by a file that was listed but could not be read."""
    outcome = col("outcome")
    size = when(outcome == UNREADABLE_DOCUMENT, col("document.size"))
    return size.when(outcome == UNREADABLE_PRICES, col("prices.size")).isNotNull()


class FolderBuilder(StreamJob):
    """Appends a company to the store once its document and its price file have both arrived.

    All state is in the ``landing_outcomes`` table: each symbol's ``outcome`` and source files.
    Built symbols are never reprocessed. Others are reprocessed whenever one of their files arrives
    or changes, so a failed download can be fixed by landing it again. Read errors can be transient,
    so the first batch of each run retries them even if the file is unchanged.
    """

    settings = {}

    def __init__(
        self,
        spark: SparkSession,
        document_folder: str,
        price_folder: str,
        store_path: str,
        out_dir: str,
    ) -> None:
        super().__init__(spark, out_dir)
        self.folders = dict(
            zip(_SUFFIXES, (document_folder, price_folder), strict=True)
        )
        self.store = TableFolder(spark, store_path)
        self.outcomes = self.table("landing_outcomes", key=("symbol",))
        self._is_first_batch = True

    def files(self) -> DataFrame:
        """Stream both folders as rows of ``symbol`` and ``document`` or ``prices`` metadata."""
        documents, prices = (
            filter_symbol_files(
                watch_folder(self.outputs.spark, folder), _SUFFIXES[kind]
            ).select("symbol", struct(*FILE_VERSION_COLUMNS, "file_name").alias(kind))
            for kind, folder in self.folders.items()
        )
        return documents.unionByName(prices, allowMissingColumns=True)

    def _due_symbols(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the symbols to build or retry, with their latest ``document`` and ``prices``."""
        incoming = batch.groupBy("symbol").agg(
            *(F.max(kind).alias(kind) for kind in self.folders)
        )
        if not self.outcomes.exists():
            return incoming
        files = struct(*self.folders)
        prev_files = col("was")
        # Output from an interrupted attempt at this batch will be overwritten, so reprocess it.
        needs_retry = (col("batch_id") == batch_id) | _has_read_error() & lit(
            self._is_first_batch
        )
        columns = (
            "symbol",
            "outcome",
            needs_retry.alias("is_open"),
            files.alias("was"),
        )
        return (
            incoming.join(self.outcomes.read().select(*columns), "symbol", "full")
            .withColumns(
                {kind: coalesce(kind, prev_files[kind]) for kind in self.folders}
            )
            .filter(
                prev_files.isNull()
                | col("is_open")
                | (col("outcome") != BUILT) & (files != prev_files)
            )
            .select(*incoming.columns)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        pending = materialize(self._due_symbols(batch, batch_id))
        self._is_first_batch = False
        if self.outcomes.exists() and pending.isEmpty():
            return
        file_contents = (
            with_file_contents(
                pending.dropna(subset=kind).select("symbol", f"{kind}.*"), folder
            )
            for kind, folder in self.folders.items()
        )
        build_result = build_from_files(
            *(df.select("symbol", "body") for df in file_contents)
        )
        metrics = BuildMetrics(prepare_for_csv(build_result))
        _, checks = run_concurrently(
            batch.sparkSession,
            lambda: self.store.add(metrics.built.fundamentals, batch_id),
            lambda: materialize(metrics.built.checks),
        )
        outcomes = checks.select("symbol", _outcome().alias("outcome")).join(
            pending, "symbol"
        )
        self.outcomes.add(
            outcomes.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        )
        self.outputs.record(self.store.path, metrics.counts())

    def result(self) -> DataFrame:
        year_end = when(col("frequency") == YEARLY, col("period_end"))
        summary = (
            with_screen_flags(self.store.read())
            .groupBy("symbol")
            .agg(
                count("*").alias("period_rows"),
                count("price").alias("priced_rows"),
                F.max(year_end).alias("period_end"),
                max_by("criteria_met", year_end).alias("criteria_met"),
            )
        )
        outcomes = self.outcomes.read().select("symbol", "outcome")
        return outcomes.join(summary, "symbol", "left").fillna(
            0, ["period_rows", "priced_rows"]
        )


def build_landed_files(
    spark: SparkSession,
    document_folder: str,
    price_folder: str,
    store_path: str,
    out_dir: str,
) -> DataFrame:
    """Build the companies whose two files have arrived since the last run with this ``out_dir``.

    Returns one row per symbol that has a file, with its outcome, its stored row counts and the
    number of value criteria met in its latest year.
    """
    job = FolderBuilder(spark, document_folder, price_folder, store_path, out_dir)
    return job.drain(job.files())


def stream_landing_folders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and screen each company once both its files have landed, and report pending symbols.

    The packed files are written to two landing folders in batches, with a build after each batch.
    Files delivered by an earlier run are skipped.
    """
    outputs = Outputs(spark, out_dir)
    folders = {
        name: outputs.path(f"landing/{name}")
        for name in ("document_files", "price_files")
    }
    store_path = outputs.path("landed_fundamentals")
    run_build = partial(
        build_landed_files, spark, *folders.values(), store_path, outputs.folder
    )

    def deliver_batch(batch_index: int) -> int:
        in_batch = crc32("file_name") % MIN_BATCHES == batch_index
        batch_files = (
            read_table(spark, data_dir, name).filter(in_batch) for name in folders
        )
        return sum(map(deliver_files, batch_files, folders.values()))

    for batch_index in range(1, MIN_BATCHES):
        if deliver_batch(batch_index):
            run_build()
    deliver_batch(0)
    return run_build()
