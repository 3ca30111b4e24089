"""Jobs that ingest new downloads and rebuild the fundamentals from them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from valuesieve.columns import PERIOD_KEY, YEARLY
from valuesieve.distributed.symbol_filters import SymbolFilter
from valuesieve.functions.criteria import SCREEN_METRICS, VALUE_SCREEN, meets_criteria
from valuesieve.operators.fundamentals import (
    BuildMetrics,
    build_per_price_history,
    build_from_files,
)
from valuesieve.operators.periods import with_load_metadata
from valuesieve.operators.prices import estimate_task_count
from valuesieve.plans import landing
from valuesieve.plans.builds import prepare_for_csv, publish_build
from valuesieve.plans.updates import rebase_price_history
from valuesieve.sources import tables
from valuesieve.sources.folders import with_file_contents
from valuesieve.sources.listing import list_symbol_files
from valuesieve.sources.outputs import Outputs
from valuesieve.sources.table_folder import TableFolder
from valuesieve.workspace import materialize, stage, run_concurrently


def _ingest_changed_files(table: TableFolder, folder: str, suffix: str) -> None:
    """Upsert a folder's new or modified files, skipping those superseded by a download.

    An unreadable file is written with a null body and timestamp, so the next run retries it.
    """
    files = list_symbol_files(table.spark, folder, suffix)
    if table.exists():
        existing = table.read().select(
            "symbol", "fetch_id", col("landed_at").alias("held_at")
        )
        is_current = col("fetch_id").isNotNull() | (col("held_at") == col("landed_at"))
        changed_files = files.join(existing, "symbol", "left").filter(
            ~is_current.eqNullSafe(True)
        )
        if (files := materialize(changed_files.select(*files.columns))).isEmpty():
            return
    landed_at = when(col("body").isNotNull(), col("landed_at")).alias("landed_at")
    landing.upsert_landing_table(
        table,
        stage(with_file_contents(files, folder).select("symbol", "body", landed_at)),
    )


class IncrementalFundamentalsStore:
    """A fundamentals store that is updated incrementally from the two landing tables.

    The ``rebuild_outcomes`` table records the document and price file versions each symbol was
    last built from, and a ``reason`` if it was skipped. It is written after the store, so symbols
    that an interrupted run ingested but did not finish remain pending for the next run.
    """

    def __init__(self, outputs: Outputs, store_path: str) -> None:
        self.outputs = outputs
        self.documents = landing.get_landing_table(outputs, tables.LANDED_DOCUMENTS)
        self.prices = landing.get_landing_table(outputs, tables.LANDED_PRICES)
        self.periods = TableFolder(
            outputs.spark, store_path, key=["symbol"], required="period_end"
        )
        self.outcomes = outputs.table("rebuild_outcomes", key=["symbol"])

    def exists(self) -> bool:
        """Return whether the initial build has completed."""
        return self.periods.exists() and self.outcomes.exists()

    def due_symbols(self) -> DataFrame:
        """Return the symbols whose ``document`` or ``prices`` changed since their last build."""
        version = struct("fetch_id", "landed_at")
        documents = self.documents.read().select("symbol", version.alias("document"))
        prices = self.prices.read().select("symbol", version.alias("prices"))
        sources = struct("document", "prices").alias("sources")
        source_versions = documents.join(prices, "symbol", "full").select(
            "symbol", sources
        )
        if not self.exists():
            return source_versions
        return source_versions.join(
            self.outcomes.read(), source_versions.columns, "left_anti"
        )

    def catch_up(self) -> None:
        """Rebuild pending symbols, replacing all their stored rows even if no rows are built."""
        pending = materialize(self.due_symbols())
        is_update = self.exists()
        symbol_filter = SymbolFilter(pending)
        inputs = (
            symbol_filter.rows(table.read()) for table in (self.documents, self.prices)
        )
        result = prepare_for_csv(
            build_from_files(*(df.select("symbol", "body") for df in inputs))
        )
        fetch_ids = pending.select(
            "symbol",
            col("sources.document.fetch_id").alias("document_fetch_id"),
            col("sources.prices.fetch_id").alias("price_fetch_id"),
        )
        rows = fetch_ids.join(
            result.fundamentals, "symbol", "left" if is_update else "inner"
        )
        rows = with_load_metadata(rows, self.periods.read() if is_update else None)
        metrics = BuildMetrics(replace(result, fundamentals=rows))
        write = TableFolder.add if is_update else TableFolder.replace
        _, outcomes = run_concurrently(
            pending.sparkSession,
            lambda: write(self.periods, metrics.built.fundamentals),
            lambda: materialize(metrics.built.outcomes),
        )
        write(self.outcomes, pending.join(outcomes, "symbol"))
        self.outputs.record(self.periods.path, metrics.counts())
        for table in (self.periods, self.outcomes):
            table.compact_if_costly()


def rebuild_from_downloads(
    spark: SparkSession,
    document_folder: str,
    price_folder: str,
    document_log: str,
    price_log: str,
    store_path: str,
    out_dir: str,
) -> DataFrame:
    """Ingest both folders, apply both Parquet download logs, and rebuild the affected companies.

    The store is initialised from the folders and always matches a full build of the ingested data.
    If it is located at ``<folder>/stored_periods``, screens on that data folder read it. Other
    builds read the ingested files when ``out_dir`` is their data folder. Returns the store.
    """
    outputs = Outputs(spark, out_dir)
    store = IncrementalFundamentalsStore(outputs, store_path)
    log_schema = tables.SCHEMAS["document_responses"]
    run_concurrently(
        spark,
        lambda: _ingest_changed_files(
            store.documents, document_folder, tables.DOCUMENT_SUFFIX
        ),
        lambda: _ingest_changed_files(store.prices, price_folder, tables.PRICE_SUFFIX),
    )
    if not store.exists():
        store.catch_up()
    documents, prices = (
        spark.read.schema(log_schema).parquet(path)
        for path in (document_log, price_log)
    )
    run_concurrently(
        spark,
        lambda: landing.land_document_responses(outputs, documents),
        lambda: landing.land_price_responses(outputs, prices),
    )
    store.catch_up()
    return store.periods.read()


def land_and_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new documents and prices into the landing tables and rebuild only affected companies."""
    outputs = Outputs(spark, out_dir)
    folders = landing.restore_landing_folders(spark, data_dir, outputs)
    log_paths = (
        tables.table_path(data_dir, name)
        for name in ("document_responses", "price_responses")
    )
    store_path = outputs.path("rebuilt_periods")
    periods = rebuild_from_downloads(
        spark, *folders, *log_paths, store_path, outputs.folder
    )
    metadata_columns = (
        "document_fetch_id",
        "price_fetch_id",
        "filing_date",
        "fiscal_quarter",
    )
    return periods.select(
        *PERIOD_KEY, *metadata_columns, "net_income", "eps", "price", *SCREEN_METRICS
    )


def rebase_and_rescreen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild on the rebased price history and report which years enter or exit the value screen.

    Overwrites the rebased prices and the ``fundamentals`` built from them. The documents are
    parsed once and reused for both the old and new prices.
    """
    outputs = Outputs(spark, out_dir)
    old_build, new_build = build_per_price_history(
        tables.read_documents(spark, data_dir),
        tables.read_raw_table(spark, data_dir, "daily_prices"),
        tables.to_quotes(rebase_price_history(spark, data_dir, outputs.folder)),
    )
    new_df = publish_build(outputs, new_build, "fundamentals", "build_rejects")
    passes_screen = meets_criteria(VALUE_SCREEN)
    is_yearly = col("frequency") == YEARLY
    old_df = old_build.fundamentals.select(
        *PERIOD_KEY, "price", passes_screen.alias("passed")
    )
    num_partitions = estimate_task_count(new_df)
    new_df, old_df = (
        df.repartition(num_partitions, *PERIOD_KEY) for df in (new_df, old_df)
    )
    return new_df.join(
        old_df.withColumnRenamed("price", "old_price"), list(PERIOD_KEY), "left"
    ).select(
        *PERIOD_KEY,
        "old_price",
        "price_date",
        "price",
        *SCREEN_METRICS,
        when(is_yearly, col("passed").eqNullSafe(True)).alias("passed_before"),
        when(is_yearly, passes_screen).alias("passes_after"),
    )
