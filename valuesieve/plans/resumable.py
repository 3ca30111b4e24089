"""A market-wide build that can be interrupted at any point and resumed later."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    lit,
    pmod,
    when,
    xxhash64,
)

from valuesieve.distributed.symbol_filters import exclude_symbols
from valuesieve.operators.fundamentals import BuildMetrics, build
from valuesieve.sources.outputs import Outputs
from valuesieve.sources.tables import read_documents, read_table


class ResumableBuild:
    """Builds fundamentals in batches (``waves``), with symbols assigned to batches by hash.

    Each batch writes its rows, then commits its symbols to the commit log (``ledger``) under the
    same attempt ID. Only rows from committed attempts are visible, so partial output from an
    interrupted batch is never read and its symbols are rebuilt. Every batch scans the inputs, so
    more batches mean more I/O but less work lost on interruption.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str | None, waves: int = 2
    ) -> None:
        self.outputs = Outputs(spark, out_dir)
        self.rows = self.outputs.table("resumable_fundamentals")
        self.ledger = self.outputs.table("finished_symbols")
        self.waves = waves

    def run(
        self, documents: DataFrame, quotes: DataFrame, max_waves: int | None = None
    ) -> None:
        """Build the uncommitted symbols, processing at most ``max_waves`` batches."""
        batch_expr = pmod(xxhash64("symbol"), self.waves)
        run_no, pending_batches = 1, range(self.waves)
        if self.ledger.exists():
            committed = self.ledger.read()
            run_no += committed.agg(F.max("run_no")).first()[0] or 0
            documents = exclude_symbols(documents, committed)
            pending_batches = sorted(documents.agg(collect_set(batch_expr)).first()[0])
        for batch_id in pending_batches[:max_waves]:
            in_batch = batch_expr == batch_id
            metrics = BuildMetrics(
                build(documents.filter(in_batch), quotes.filter(in_batch))
            )
            result = metrics.built
            attempt_id = lit(uuid.uuid4().hex).alias("attempt")
            self.rows.add(result.fundamentals.select("*", attempt_id))
            self.ledger.add(
                result.outcomes.select("*", attempt_id, lit(run_no).alias("run_no"))
            )
            self.outputs.record(
                self.rows.path, {"run_no": run_no, "wave": batch_id} | metrics.counts()
            )

    def fundamentals(self) -> DataFrame:
        """Return the rows of all committed symbols. Broadcasts only one attempt ID per batch."""
        attempt_ids = self.ledger.read().select("attempt").distinct()
        return (
            self.rows.read()
            .join(broadcast(attempt_ids), "attempt", "left_semi")
            .drop("attempt")
        )

    def progress(self) -> DataFrame:
        """Return each committed symbol's outcome, row counts and the run that committed it."""
        symbol_stats = (
            self.fundamentals()
            .groupBy("symbol")
            .agg(
                count("*").alias("period_rows"),
                count("price").alias("priced_rows"),
                F.max("period_end").alias("last_period_end"),
            )
        )
        outcome = (
            when(col("reason").isNull(), "built").otherwise("rejected").alias("outcome")
        )
        return (
            self.ledger.read()
            .join(symbol_stats, "symbol", "left")
            .fillna(0, ["period_rows", "priced_rows"])
            .select(
                "symbol",
                outcome,
                "period_rows",
                "priced_rows",
                "last_period_end",
                "run_no",
            )
        )


def resume_stopped_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    waves: int = 2,
    stop_after: int = 1,
) -> DataFrame:
    """Run a market-wide build for ``stop_after`` batches, then resume it in a second run.

    The second run recovers its progress solely from the state persisted in ``out_dir``.
    """
    folder = Outputs(spark, out_dir).folder
    inputs = read_documents(spark, data_dir), read_table(
        spark, data_dir, "daily_prices"
    )
    ResumableBuild(spark, folder, waves).run(*inputs, max_waves=stop_after)
    resumed_build = ResumableBuild(spark, folder, waves)
    resumed_build.run(*inputs)
    return resumed_build.progress()
