"""Streaming job that updates the value stock screen as periods are appended."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    datediff,
    getbit,
    inline,
    lit,
    struct,
    when,
)

from valuesieve.columns import STORED_FIGURES, YEARLY
from valuesieve.functions.criteria import SCREEN_METRICS
from valuesieve.operators.screening import latest, screen_years
from valuesieve.streaming.inbox import stream_table
from valuesieve.streaming.job import StreamJob

_VERSION_COLUMNS = ("period_end", "row_id")
# The only columns the screen needs from the previous year.
_GROWTH_BASE_COLUMNS = (*_VERSION_COLUMNS, "eps")
_DAY_BITS = (dt.date.max - dt.date.min).days.bit_length()


def get_latest_two_years(periods: DataFrame) -> DataFrame:
    """Return each symbol's current row for the ``newest`` year and EPS for the ``previous`` one.

    Using only built-in max aggregates keeps streaming state fixed-size and in the JVM, and allows
    partial aggregation before the shuffle. Spark has no second-largest aggregate, so for each bit
    of the day number we track the latest year with that bit unset. An earlier day number always has
    a 0 at some bit where a later one has a 1, so one of these maxima must be the previous year.
    """
    day_number = datediff("period_end", lit(dt.date.min.isoformat()).cast("date"))
    latest_per_unset_bit = (
        F.max(when(getbit(day_number, lit(bit)) == 0, struct(*_GROWTH_BASE_COLUMNS)))
        for bit in range(_DAY_BITS)
    )
    earlier_years = F.filter(
        "held", lambda year: year["period_end"] < col("newest.period_end")
    )
    return (
        periods.filter(col("frequency") == YEARLY)
        .groupBy("symbol")
        .agg(
            F.max(struct(*_VERSION_COLUMNS, *STORED_FIGURES)).alias("newest"),
            array(*latest_per_unset_bit).alias("held"),
        )
        .select("symbol", "newest", array_max(earlier_years).alias("previous"))
    )


def _to_periods(years: DataFrame) -> DataFrame:
    """Explode the output of ``get_latest_two_years`` into one or two yearly rows per symbol."""
    previous_fields = (
        (col("previous")[name] if name in _GROWTH_BASE_COLUMNS else lit(None)).alias(
            name
        )
        for name in (*_VERSION_COLUMNS, *STORED_FIGURES)
    )
    periods = inline(array("newest", struct(*previous_fields)))
    return years.select("symbol", lit(YEARLY).alias("frequency"), periods).dropna(
        subset="row_id"
    )


class CurrentScreen(StreamJob):
    """Re-screens the latest year of only the symbols updated in each batch.

    A symbol that no longer passes is upserted as failing, which excludes it from the result.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        super().__init__(spark, out_dir)
        self.verdicts = self.table("screen_verdicts", key=("symbol",))

    def transform(self, stream: DataFrame) -> DataFrame:
        return get_latest_two_years(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        columns = ("symbol", *_VERSION_COLUMNS, *SCREEN_METRICS, "passes")
        self.verdicts.add(
            latest(screen_years(_to_periods(batch))).select(*columns), batch_id
        )

    def result(self) -> DataFrame:
        return self.verdicts.read().filter("passes").drop("passes")


def stream_current_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the list of passing stocks as new, late and restated periods arrive."""
    job = CurrentScreen(spark, out_dir)
    return job.drain(stream_table(job.outputs, data_dir, "stored_periods"))
