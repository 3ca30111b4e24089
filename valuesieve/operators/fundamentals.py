"""The fundamentals table: joined statements, the price at period end, ratios and growth."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    struct,
    when,
)

from valuesieve.columns import FREQUENCIES, FUNDAMENTALS_COLUMNS, STATEMENT_TYPES
from valuesieve.distributed.symbol_filters import SymbolFilter
from valuesieve.operators.metrics import with_metrics
from valuesieve.operators.prices import with_period_price
from valuesieve.operators.statements import parse_periods
from valuesieve.sources.documents import (
    MALFORMED_JSON,
    MISSING_DOCUMENT,
    OK,
    UNREADABLE_DOCUMENT,
)
from valuesieve.sources.price_text import (
    MISSING_COLUMNS,
    UNREADABLE_PRICES,
    split_price_files,
    parse_price_rows,
)
from valuesieve.workspace import materialize, stage, run_concurrently


@dataclass(frozen=True)
class BuildResult:
    """The fundamentals rows and the validation results for every symbol, built or skipped.

    ``checks`` holds each symbol's ``verdict`` on its document and ``price_verdict`` on its prices,
    null where that input is missing. ``parsed`` holds the document-level output of
    ``parse_periods``, without the periods.
    """

    fundamentals: DataFrame
    checks: DataFrame
    parsed: DataFrame

    @property
    def outcomes(self) -> DataFrame:
        """Each symbol with its skip ``reason``, null if it was built."""
        return self.checks.select("symbol", _skip_reason().alias("reason"))

    @property
    def rejects(self) -> DataFrame:
        """The skipped symbols with their reasons."""
        return self.outcomes.filter(col("reason").isNotNull())


class TooManyRejects(RuntimeError):
    """Raised when the reject rate exceeds its threshold, suggesting a vendor or storage failure."""


class BuildMetrics:
    """Collects a build's symbol and row counts during the write, without an extra Spark job."""

    def __init__(self, result: BuildResult) -> None:
        self._symbols = Observation()
        self._rows = Observation()
        checks = result.checks.observe(
            self._symbols,
            count_if(col("verdict") != UNREADABLE_DOCUMENT).alias("documents_read"),
            count_if(_skip_reason().isNull()).alias("symbols_built"),
            count(_skip_reason()).alias("symbols_skipped"),
        )
        row_metrics = count("period_end").alias("rows_built"), count("price").alias(
            "rows_priced"
        )
        fundamentals = result.fundamentals.observe(self._rows, *row_metrics)
        self.built = replace(result, fundamentals=fundamentals, checks=checks)

    def counts(self) -> dict[str, int]:
        """Return the counts. Blocks until the rows of ``built`` and its outcomes or rejects are written."""
        return self._symbols.get | self._rows.get

    def limit_rejects(self, max_reject_rate: float) -> None:
        """Raise if the reject rate exceeds ``max_reject_rate``. Blocks only until rejects are written."""
        skipped_count = self._symbols.get["symbols_skipped"]
        total_count = self._symbols.get["symbols_built"] + skipped_count
        if total_count and skipped_count / total_count > max_reject_rate:
            raise TooManyRejects(
                f"{skipped_count} of {total_count} symbols were skipped; see the rejects."
            )


def _quoted_symbols(quotes: DataFrame) -> DataFrame:
    return quotes.select("symbol").distinct()


def _mark_priced(symbols: DataFrame) -> DataFrame:
    return symbols.withColumn("price_verdict", lit(OK))


def _skip_reason() -> Column:
    verdict = coalesce("verdict", lit(MISSING_DOCUMENT))
    price_verdict = col("price_verdict")
    return (
        when(
            verdict.isin(MISSING_DOCUMENT, MALFORMED_JSON, UNREADABLE_DOCUMENT), verdict
        )
        .when(price_verdict == UNREADABLE_PRICES, price_verdict)
        .when(~price_verdict.eqNullSafe(OK), "missing_prices")
        .when(verdict != OK, verdict)
    )


def with_skip_reason(verdicts: DataFrame, priced_symbols: DataFrame) -> DataFrame:
    """Replace ``verdict``, which is null for a missing document, with the skip ``reason``."""
    checks = verdicts.join(_mark_priced(priced_symbols), "symbol", "left")
    return checks.withColumn("reason", _skip_reason()).drop("verdict", "price_verdict")


def stage_periods(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage ``parse_periods`` output as one flat table and return its document and period views."""
    metadata_columns = parsed.drop("symbol", "periods").columns
    is_first = coalesce("place", lit(0)) == 0
    exploded = parsed.select("*", posexplode_outer("periods").alias("place", "period"))
    first_row_metadata = when(is_first, struct(*metadata_columns)).alias("facts")
    staged = stage(exploded.select("symbol", first_row_metadata, "period.*"))
    documents = staged.filter("facts.verdict IS NOT NULL").select("symbol", "facts.*")
    return documents, staged.filter("period_end IS NOT NULL").drop("facts")


def _assemble_build(
    parsed: DataFrame,
    periods: DataFrame,
    price_verdicts: DataFrame,
    expected: DataFrame | None = None,
    also: Sequence[str] = (),
) -> BuildResult:
    verdicts = parsed.select("symbol", "verdict")
    if expected is not None:
        verdicts = verdicts.join(expected.select("symbol"), "symbol", "full")
    priced_symbols = price_verdicts.filter(col("price_verdict") == OK).select("symbol")
    fundamentals = with_metrics(periods.join(priced_symbols, "symbol"))
    checks = verdicts.join(price_verdicts, "symbol", "left")
    return BuildResult(
        fundamentals.select(*FUNDAMENTALS_COLUMNS, *also), checks, parsed
    )


def build(
    documents: DataFrame,
    quotes: DataFrame,
    *,
    expected_symbols: DataFrame | None = None,
    frequencies: Sequence[str] = FREQUENCIES,
    keep_reports: bool = False,
    few_symbols: bool = False,
) -> BuildResult:
    """Build fundamentals for symbols with a valid document and prices, isolating failures per symbol.

    ``documents`` has one ``body`` per ``symbol``. ``expected_symbols`` without a document are
    reported as rejects. Set ``few_symbols`` if the documents cover a small part of the market,
    to filter out quotes for other symbols.
    """

    def find_quoted_symbols() -> tuple[SymbolFilter | None, DataFrame]:
        symbol_filter = (
            SymbolFilter(materialize(documents.select("symbol")))
            if few_symbols
            else None
        )
        quoted_symbols = (
            symbol_filter.aggregated(quotes, _quoted_symbols)
            if symbol_filter
            else _quoted_symbols(quotes)
        )
        return symbol_filter, materialize(quoted_symbols)

    (parsed, periods), (symbol_filter, quoted_symbols) = run_concurrently(
        documents.sparkSession,
        lambda: stage_periods(
            parse_periods(documents, frequencies, keep_reports=keep_reports)
        ),
        find_quoted_symbols,
    )
    priced_periods = with_period_price(periods, quotes, only=symbol_filter)
    report_columns = STATEMENT_TYPES if keep_reports else ()
    return _assemble_build(
        parsed,
        priced_periods,
        _mark_priced(quoted_symbols),
        expected_symbols,
        report_columns,
    )


def build_per_price_history(
    documents: DataFrame, *price_histories: DataFrame
) -> list[BuildResult]:
    """Build fundamentals for each price history, parsing documents once. Rows include ``price_date``."""
    (parsed, periods), *symbols_per_history = run_concurrently(
        documents.sparkSession,
        lambda: stage_periods(parse_periods(documents)),
        *(
            partial(materialize, _mark_priced(_quoted_symbols(quotes)))
            for quotes in price_histories
        ),
    )
    return [
        _assemble_build(
            parsed, with_period_price(periods, quotes), symbols, also=["price_date"]
        )
        for quotes, symbols in zip(price_histories, symbols_per_history, strict=True)
    ]


def build_from_files(documents: DataFrame, price_files: DataFrame) -> BuildResult:
    """Build fundamentals using saved price files. Every symbol that has either file is reported.

    A null ``body`` marks an unreadable file and rejects only that symbol. A price file with a
    valid header but no valid rows produces null prices, not a reject.
    """

    def read_documents() -> tuple[DataFrame, DataFrame]:
        parsed = parse_periods(documents.withColumn("is_unread", col("body").isNull()))
        verdict = when(col("is_unread"), UNREADABLE_DOCUMENT).otherwise(col("verdict"))
        return stage_periods(parsed.withColumn("verdict", verdict).drop("is_unread"))

    def read_prices() -> tuple[DataFrame, DataFrame]:
        lines = stage(split_price_files(price_files))
        reason = col("reason")
        verdict = (
            when(bool_or(reason == UNREADABLE_PRICES), UNREADABLE_PRICES)
            .when(bool_or(reason == MISSING_COLUMNS), MISSING_COLUMNS)
            .otherwise(OK)
        )
        verdicts = lines.groupBy("symbol").agg(verdict.alias("price_verdict"))
        return parse_price_rows(lines), materialize(verdicts)

    spark = documents.sparkSession
    (parsed, periods), (quotes, price_verdicts) = run_concurrently(
        spark, read_documents, read_prices
    )
    return _assemble_build(
        parsed,
        with_period_price(periods, quotes),
        price_verdicts,
        expected=price_verdicts,
    )
