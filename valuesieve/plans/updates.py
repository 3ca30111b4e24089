"""Jobs that update a store incrementally.

A store is seeded from an input table. Later runs with the same ``out_dir`` continue from the
previous state, write only the affected rows, and are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    quarter,
    struct,
    when,
    year,
)

from valuesieve.columns import DAY_KEY, PERIOD_KEY, STORED_FIGURES
from valuesieve.distributed.symbol_filters import (
    SymbolFilter,
    pending_symbols,
    exclude_symbols,
)
from valuesieve.functions.ratios import EQUITY
from valuesieve.operators import downloads, matrix, prices
from valuesieve.operators.fundamentals import BuildMetrics, build
from valuesieve.operators.periods import prepare_for_append, current_periods
from valuesieve.operators.rebasing import rebase
from valuesieve.operators.screening import compare_screen_results
from valuesieve.operators.statements import period_rows
from valuesieve.sources.documents import OK
from valuesieve.sources.outputs import Outputs
from valuesieve.sources.price_text import (
    split_price_files,
    price_rejects,
    parse_price_rows,
)
from valuesieve.sources.table_folder import TableFolder
from valuesieve.sources.tables import (
    MERGED_PRICES,
    PRICE_SUFFIX,
    REBASED_PRICES,
    read_raw_table,
    read_documents,
    read_table,
    select_symbol_files,
    ensure_parallelism,
)
from valuesieve.workspace import materialize, small_table, stage, run_concurrently

_QUARTER = ("price_year", "price_quarter")


def period_store(spark: SparkSession, data_dir: str, outputs: Outputs) -> TableFolder:
    """Return the append-only store, named so that screens can read it from the output folder."""
    stored = read_table(spark, data_dir, "stored_periods").withColumn(
        "origin", lit("stored")
    )
    return outputs.seeded("stored_periods", stored)


def append_fundamentals(store: TableFolder, fundamentals: DataFrame) -> None:
    """Append built rows to the store, if there are any."""
    rows = materialize(fundamentals.withColumn("origin", lit("built")))
    if not rows.isEmpty():
        store.add(prepare_for_append(rows, store.read()))


def append_new_symbols(
    store: TableFolder,
    documents: DataFrame,
    quotes: DataFrame,
    write_rejects: Callable[[DataFrame], object],
) -> dict[str, int]:
    """Build and append the ingested symbols missing from ``store``, and return the build counts."""
    metrics = BuildMetrics(
        build(exclude_symbols(documents, store.read()), quotes, few_symbols=True)
    )
    run_concurrently(
        store.spark,
        lambda: append_fundamentals(store, metrics.built.fundamentals),
        lambda: write_rejects(metrics.built.rejects),
    )
    return metrics.counts()


def update_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, passes: int = 2
) -> DataFrame:
    """Append the ingested symbols that are not stored yet, leaving existing symbols unchanged.

    Additional passes pick up late-arriving documents and are otherwise no-ops. Downloads ingested
    into either folder are treated as documents. Screens read the updated store when ``out_dir`` is
    their data folder. Returns each period's current figures, its ``origin`` and its row count in
    the store (``copies``).
    """
    outputs = Outputs(spark, out_dir)
    store = period_store(spark, data_dir, outputs)
    rejects = outputs.table("update_rejects")
    quotes = read_table(spark, data_dir, "daily_prices")
    documents = read_documents(spark, data_dir, landing_dir=out_dir)
    outputs.record(
        "stored_periods", append_new_symbols(store, documents, quotes, rejects.replace)
    )
    for _ in range(passes - 1):
        processed = store.read().select("symbol").union(rejects.read().select("symbol"))
        documents = read_documents(spark, data_dir, landing_dir=out_dir)
        if not pending_symbols(documents, processed).isEmpty():
            counts = append_new_symbols(
                store, exclude_symbols(documents, processed), quotes, rejects.add
            )
            outputs.record("stored_periods", counts)
    return current_periods(store.read(), count("*").alias("copies")).select(
        *PERIOD_KEY,
        "origin",
        "copies",
        "filing_date",
        "price",
        "eps",
        "net_income",
        EQUITY,
    )


class RefreshResult(NamedTuple):
    """A table of periods before and after a refresh, and the rows that the refresh wrote."""

    before: DataFrame
    changes: DataFrame
    after: DataFrame


def refresh_periods(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> RefreshResult:
    """Upsert the periods of each symbol's latest valid download into ``refreshed_periods``."""
    columns = (
        *PERIOD_KEY,
        "outcome",
        *downloads.RECENCY_COLUMNS,
        *STORED_FIGURES,
        "currency_symbol",
    )
    defaults = {"outcome": lit("kept"), **downloads.null_recency_columns()}
    stored = current_periods(read_table(spark, data_dir, "stored_periods")).withColumns(
        defaults
    )
    target = outputs.seeded(
        "refreshed_periods", stored.select(*columns), key=PERIOD_KEY
    )
    target.compact_if_costly()
    before = target.read()

    responses = ensure_parallelism(read_table(spark, data_dir, "document_responses"))
    validated = materialize(downloads.check_document_responses(responses))
    outputs.publish(
        "document_response_rejects", downloads.get_rejected_calls(validated)
    )
    latest = downloads.drop_superseded(
        downloads.latest_valid_responses(validated), before
    )
    periods = materialize(period_rows(latest))
    priced_periods = prices.with_period_price(
        periods, read_table(spark, data_dir, "daily_prices")
    )

    existing = before.select(*PERIOD_KEY, lit("replaced").alias("outcome"))
    changes = priced_periods.join(existing, list(PERIOD_KEY), "left").fillna(
        {"outcome": "inserted"}
    )
    return RefreshResult(before, target.add(changes.select(*columns)), target.read())


def upsert_refreshed_periods(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new downloads into the stored periods, leaving all other rows unchanged."""
    refreshed = refresh_periods(spark, data_dir, Outputs(spark, out_dir)).after
    return refreshed.drop("fetched_at", "currency_symbol")


def refresh_and_rescreen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new downloads and report which refreshed symbols entered or exited the screen."""
    before, changes, after = refresh_periods(spark, data_dir, Outputs(spark, out_dir))
    return compare_screen_results(
        materialize(changes.select("symbol").distinct()), before, after
    )


def reprice_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update stored prices from current adjusted closes, which change after splits and dividends.

    Only rows whose price changed are written. All other columns keep their values.
    """
    stored = current_periods(read_table(spark, data_dir, "stored_periods"))
    target = Outputs(spark, out_dir).seeded("repriced_periods", stored, key=PERIOD_KEY)
    target.compact_if_costly()
    before = target.read()
    join_keys = list(PERIOD_KEY)

    old_prices = before.select(*join_keys, col("price").alias("old_price"))
    outcome = (
        when(col("price").isNull(), "no_quote")
        .when(col("price") == col("old_price"), "same")
        .otherwise("repriced")
    )
    new_prices = prices.with_period_price(
        old_prices, read_table(spark, data_dir, "daily_prices")
    )
    new_prices = materialize(new_prices.withColumn("outcome", outcome))
    changed_prices = new_prices.filter(col("outcome") == "repriced").select(
        *join_keys, "price"
    )
    target.add(
        before.drop("price").join(changed_prices, join_keys).select(*before.columns)
    )
    after = target.read().select(*join_keys, "price")
    return (
        new_prices.drop("price")
        .join(after, join_keys)
        .select(*join_keys, "old_price", "price", "outcome")
    )


def _read_price_updates(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Parse all price files and responses, writing rejects to ``price_update_rejects``."""
    files = select_symbol_files(
        read_raw_table(spark, data_dir, "price_files"), PRICE_SUFFIX
    )
    file_lines = split_price_files(ensure_parallelism(files))
    response_lines = downloads.parse_price_response_lines(
        read_table(spark, data_dir, "price_responses")
    )
    lines = stage(response_lines.unionByName(file_lines, allowMissingColumns=True))
    outputs.publish("price_update_rejects", price_rejects(lines).distinct())
    return parse_price_rows(lines)


def _with_quarter(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict(zip(_QUARTER, (year("price_date"), quarter("price_date"))))
    )


def select_days_to_update(daily_prices: DataFrame, updates: DataFrame) -> DataFrame:
    """Filter a price table to the quarters, dates and symbols present in ``updates``.

    Other year and quarter partitions are pruned. The collect is bounded to one row per date.
    """
    date_rows, symbol_filter = run_concurrently(
        daily_prices.sparkSession,
        updates.select("price_date", *_QUARTER).distinct().collect,
        lambda: SymbolFilter(materialize(updates.select("symbol").distinct())),
    )
    for column in _QUARTER:
        daily_prices = daily_prices.filter(
            col(column).isin({row[column] for row in date_rows})
        )
    dates_df = small_table(
        daily_prices.sparkSession, [row[:1] for row in date_rows], "price_date DATE"
    )
    return symbol_filter.rows(
        daily_prices.join(broadcast(dates_df), "price_date", "left_semi")
    )


def merge_price_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert prices from files and downloads into the daily price table, preferring downloads.

    A download is never overwritten by a file or an older download, even in a later run. ``origin``
    and ``outcome`` describe the most recent merge that included an update for the row.
    """
    outputs = Outputs(spark, out_dir)
    defaults = {
        "origin": lit("stored"),
        "outcome": lit("kept"),
        **downloads.null_recency_columns(),
    }
    daily_prices = prices.day_prices(
        read_table(spark, data_dir, "daily_prices")
    ).withColumns(defaults)
    daily_prices = _with_quarter(daily_prices).hint("rebalance", *_QUARTER)
    table_options = {"key": (*DAY_KEY, *_QUARTER), "partition_by": _QUARTER}
    target, incoming = run_concurrently(
        spark,
        lambda: outputs.seeded(MERGED_PRICES, daily_prices, **table_options),
        lambda: _with_quarter(_read_price_updates(spark, data_dir, outputs)),
    )
    target.compact_if_costly()

    version = struct(*downloads.RECENCY_COLUMNS)
    old_values = struct("price", version.alias("call")).alias("old")
    existing = select_days_to_update(target.read(), incoming).select(
        *DAY_KEY, old_values
    )
    origin = when(col("fetch_id").isNull(), "file").otherwise("response")
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(col("old.price") == col("price"), "kept")
        .otherwise("updated")
    )
    updates = (
        _with_quarter(prices.deduplicate_price_updates(incoming))
        .join(existing.hint("merge"), list(DAY_KEY), "left")
        .filter(col("old").isNull() | (version >= col("old.call")))
        .withColumns({"origin": origin, "outcome": outcome})
    )
    target.add(updates.select(*daily_prices.columns).hint("rebalance", *_QUARTER))
    return target.read().select(*DAY_KEY, "price", "origin", "outcome")


def rebase_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge prices from files and downloads into each history and back-adjust earlier prices.

    Downloads with no dates overlapping their history may leave a discontinuity and are written to
    the ``unlinked_downloads`` table, where files have a null ``fetch_id``. Jobs whose data folder
    is ``out_dir`` read the result instead of the raw quotes. This job always starts from the raw
    quotes, so reruns never adjust a price twice.
    """
    outputs = Outputs(spark, out_dir)
    incoming = _read_price_updates(spark, data_dir, outputs)
    rebased = rebase(read_raw_table(spark, data_dir, "daily_prices"), incoming)
    outputs.publish("unlinked_downloads", rebased.gaps)
    return outputs.publish(REBASED_PRICES, rebased.prices)


def refresh_line_item_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace each downloaded company's matrix rows, deriving the fiscal calendar from its reports.

    An older download never overwrites a newer one, even in a later run.
    """
    outputs = Outputs(spark, out_dir)
    target = outputs.table("refreshed_matrix", key=("symbol",))
    if not target.exists():
        documents = read_documents(spark, data_dir).withColumns(
            downloads.null_recency_columns()
        )
        initial_matrix = target.replace(matrix.line_item_matrix(documents, None))
        skipped = exclude_symbols(documents, initial_matrix)
        outputs.publish("matrix_rejects", matrix.documents_without_calendar(skipped))
    target.compact_if_costly()

    responses = ensure_parallelism(read_table(spark, data_dir, "document_responses"))
    status = coalesce(downloads.failure_reason(), "reason", lit(OK))
    validated = stage(
        matrix.with_calendar_fault(responses).withColumn("verdict", status)
    )
    outputs.publish("matrix_response_rejects", downloads.get_rejected_calls(validated))
    latest = downloads.drop_superseded(
        downloads.latest_valid_responses(validated), target.read()
    )
    latest = ensure_parallelism(
        materialize(latest.select("symbol", "body", *downloads.RECENCY_COLUMNS))
    )
    # Add a marker row with a null line item per download, so a download that produces no matrix
    # rows still replaces all of the symbol's existing rows.
    matrix_df = matrix.line_item_matrix(latest, None)
    target.add(matrix_df.unionByName(latest.drop("body"), allowMissingColumns=True))
    return target.read().filter(col("line_item").isNotNull()).drop("fetched_at")
