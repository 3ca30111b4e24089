"""Streaming jobs that update price tables from quotes and price downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    datediff,
    element_at,
    expr,
    size,
    struct,
    trunc,
)

from valuesieve.columns import DAY_KEY, YEARLY
from valuesieve.operators import downloads
from valuesieve.operators.daily import PRICE_METRIC_INPUTS, with_price_metrics
from valuesieve.operators.periods import current_periods
from valuesieve.operators.prices import filter_traded_quotes, deduplicate_price_updates
from valuesieve.operators.screening import latest
from valuesieve.sources.price_text import price_rejects, parse_price_rows
from valuesieve.sources.tables import read_table
from valuesieve.streaming.inbox import stream_table
from valuesieve.streaming.job import STATE_SETTINGS, StreamJob
from valuesieve.workspace import materialize

_MAX_DAYS_IN_QUARTER = 92


class PriceUpserter(StreamJob):
    """Upserts the price for each symbol and day from the latest response that contains one.

    Batches never read the table. Rows carry their fetch time, which resolves conflicts on read.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        super().__init__(spark, out_dir)
        self.prices = self.table(
            "downloaded_prices", key=DAY_KEY, newest_by=downloads.RECENCY_COLUMNS
        )
        self.rejects = self.table("streamed_price_rejects")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        lines = materialize(downloads.parse_price_response_lines(batch))
        self.rejects.add(price_rejects(lines).distinct(), batch_id)
        self.prices.add(deduplicate_price_updates(parse_price_rows(lines)), batch_id)

    def result(self) -> DataFrame:
        return self.prices.read().select(*DAY_KEY, "price", "fetch_id", "fetched_at")


class LatestValuation(StreamJob):
    """Values each symbol at its latest price. The state is one date and price per symbol."""

    output_mode = "update"

    def __init__(self, stored_periods: DataFrame, out_dir: str | None = None) -> None:
        super().__init__(stored_periods.sparkSession, out_dir)
        latest_years = latest(
            current_periods(stored_periods).filter(col("frequency") == YEARLY)
        )
        self.figures = materialize(
            latest_years.select("symbol", "period_end", *PRICE_METRIC_INPUTS)
        )
        self.valuations = self.table("latest_valuations", key=("symbol",))

    def transform(self, stream: DataFrame) -> DataFrame:
        latest_quote = F.max(struct("price_date", col("adjusted_close").alias("price")))
        per_symbol = (
            filter_traded_quotes(stream)
            .groupBy("symbol")
            .agg(latest_quote.alias("newest"))
        )
        return per_symbol.select("symbol", "newest.*")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        valuations = with_price_metrics(batch.join(self.figures, "symbol", "left"))
        columns = (*DAY_KEY, "price", "period_end", "market_cap", "pe", "pb")
        self.valuations.add(valuations.select(*columns), batch_id)

    def result(self) -> DataFrame:
        return self.valuations.read()


class QuarterlyBars(StreamJob):
    """Aggregates daily prices into OHLC bars per symbol and calendar quarter.

    A late quote can raise the quarter's low, so storing only the bar is not enough. The state holds
    one price per day of the quarter, so its size does not grow with the number of quotes.
    """

    output_mode = "update"
    # Skip whole-stage codegen: for an aggregate this wide, compilation costs more than it saves.
    settings = STATE_SETTINGS | {"spark.sql.codegen.maxFields": "50"}

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        super().__init__(spark, out_dir)
        self.bars = self.table("quarterly_bars", key=("symbol", "quarter_start"))

    def transform(self, stream: DataFrame) -> DataFrame:
        day_prices = (
            expr(f"max(IF(day_no = {day_offset}, adjusted_close, NULL))")
            for day_offset in range(_MAX_DAYS_IN_QUARTER)
        )
        return (
            filter_traded_quotes(stream)
            .withColumn("quarter_start", trunc("price_date", "quarter"))
            .withColumn("day_no", datediff("price_date", "quarter_start"))
            .groupBy("symbol", "quarter_start")
            .agg(array_compact(array(*day_prices)).alias("days"))
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        bars = batch.select(
            "symbol",
            "quarter_start",
            size("days").cast("bigint").alias("priced_days"),
            element_at("days", 1).alias("open_price"),
            array_max("days").alias("high_price"),
            array_min("days").alias("low_price"),
            element_at("days", -1).alias("close_price"),
        )
        self.bars.add(bars, batch_id)

    def result(self) -> DataFrame:
        return self.bars.read()


def stream_price_upserts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert daily prices from downloads that may overlap, repeat or arrive late."""
    job = PriceUpserter(spark, out_dir)
    return job.drain(stream_table(job.outputs, data_dir, "price_responses"))


def stream_latest_valuation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each stock's latest price, market cap, P/E and P/B from a stream of quotes."""
    job = LatestValuation(read_table(spark, data_dir, "stored_periods"), out_dir)
    return job.drain(stream_table(job.outputs, data_dir, "daily_prices"))


def stream_quarterly_price_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update quarterly price bars from a stream of quotes, including late corrections."""
    job = QuarterlyBars(spark, out_dir)
    return job.drain(stream_table(job.outputs, data_dir, "daily_prices"))
