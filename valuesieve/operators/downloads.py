"""Download logs: one row per delivered API call, including retries, failures and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from valuesieve.distributed.skew import salted_join
from valuesieve.operators.statements import parse_periods
from valuesieve.sources.documents import OK
from valuesieve.sources.price_text import price_lines, split_price_text
from valuesieve.workspace import materialize

# The data vendor's daily API call quota.
CALL_BUDGET = 150_000

DOCUMENTS = "documents"
PRICES = "prices"
RECENCY_COLUMNS = ("fetched_at", "fetch_id")
CALL_COLUMNS = ("fetch_id", "symbol", "fetched_at", "http_status")


def null_recency_columns() -> dict[str, Column]:
    """Return null ``RECENCY_COLUMNS`` for rows that did not come from an API call."""
    return {
        "fetched_at": lit(None).cast("timestamp"),
        "fetch_id": lit(None).cast("bigint"),
    }


def is_successful() -> Column:
    """Return whether a call has status 200 and a non-empty body. Never null."""
    return coalesce((col("http_status") == 200) & (col("body") != ""), lit(False))


def failure_reason() -> Column:
    """Return the reason a call failed, or null if it succeeded."""
    return (
        when(col("http_status").isNull(), "no_answer")
        .when(col("http_status") != 200, "http_error")
        .when(~is_successful(), "empty_body")
    )


def failed_calls(responses: DataFrame) -> DataFrame:
    """Return the deduplicated failed calls with their failure ``reason``."""
    failed = responses.filter(~is_successful())
    return failed.select(*CALL_COLUMNS, failure_reason().alias("reason")).distinct()


def latest_per_symbol(responses: DataFrame) -> DataFrame:
    """Return the latest response per symbol. Each task shuffles at most one row per symbol."""
    row_struct = struct(*responses.drop("symbol").columns)
    latest = max_by(row_struct, struct(*RECENCY_COLUMNS)).alias("latest")
    return responses.groupBy("symbol").agg(latest).select("symbol", "latest.*")


def _merge_failure_into_verdict(checked_responses: DataFrame) -> DataFrame:
    return checked_responses.withColumn("verdict", coalesce("failure", "verdict")).drop(
        "failure"
    )


def check_document_responses(responses: DataFrame) -> DataFrame:
    """Apply ``parse_periods`` to a download log, using a failed call's failure reason as its verdict."""
    return _merge_failure_into_verdict(
        parse_periods(responses.withColumn("failure", failure_reason()))
    )


def parse_price_response_lines(responses: DataFrame) -> DataFrame:
    """Apply ``price_lines`` to a download log, rejecting failed calls with their failure reason."""
    flagged = responses.withColumn("failure", failure_reason())
    return price_lines(
        _merge_failure_into_verdict(split_price_text(flagged, has_footer=True))
    )


def drop_superseded(
    latest: DataFrame, applied: DataFrame, *, again: bool = True
) -> DataFrame:
    """Drop ``latest`` responses that are older than one already ``applied`` for the same symbol.

    If ``again`` is false, also drop responses that have already been applied.
    """
    recency = struct(*RECENCY_COLUMNS)
    last_applied = (
        applied.filter(col("fetch_id").isNotNull())
        .groupBy("symbol")
        .agg(F.max(recency))
    )
    joined = latest.join(last_applied.toDF("symbol", "held"), "symbol", "left")
    should_apply = recency >= col("held") if again else recency > col("held")
    return joined.filter(col("held").isNull() | should_apply).drop("held")


def latest_valid_responses(checked_responses: DataFrame) -> DataFrame:
    """Return each symbol's latest response among those with an ``OK`` verdict."""
    return latest_per_symbol(checked_responses.filter(col("verdict") == OK))


def get_rejected_calls(checked_responses: DataFrame) -> DataFrame:
    """Return the deduplicated calls whose verdict is not ``OK``, with the verdict as ``reason``."""
    rejected = checked_responses.filter(col("verdict") != OK)
    return rejected.select(*CALL_COLUMNS, col("verdict").alias("reason")).distinct()


def union_call_logs(
    document_responses: DataFrame, price_responses: DataFrame
) -> DataFrame:
    """Union both logs without their response bodies, adding ``dataset`` and ``succeeded``."""
    documents, prices = (
        log.select(
            lit(name).alias("dataset"),
            *CALL_COLUMNS,
            is_successful().alias("succeeded"),
        )
        for name, log in ((DOCUMENTS, document_responses), (PRICES, price_responses))
    )
    return documents.unionByName(prices)


def summarise_failing_downloads(calls: DataFrame) -> DataFrame:
    """Summarise failures since the last success for each dataset and symbol whose last call failed."""
    key_columns = ["dataset", "symbol"]
    calls = materialize(calls.distinct())
    recency = struct(*RECENCY_COLUMNS)
    last_successes = (
        calls.filter("succeeded")
        .groupBy(*key_columns)
        .agg(F.max(recency).alias("last_success"))
    )
    failures = calls.filter(~col("succeeded"))
    return (
        salted_join(
            failures, last_successes, key_columns, spread_by="fetch_id", how="left"
        )
        .filter(col("last_success").isNull() | (recency > col("last_success")))
        .groupBy(*key_columns)
        .agg(
            count("*").alias("failed_calls"),
            F.min("fetched_at").alias("failing_since"),
            max_by("http_status", recency).alias("last_http_status"),
            F.max("last_success.fetched_at").alias("last_success_at"),
        )
    )
