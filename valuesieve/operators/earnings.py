"""Reported and estimated earnings per share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lead,
    lit,
    median,
    row_number,
    struct,
    when,
)

from valuesieve.columns import EARNINGS_FIGURES, FREQUENCIES, QUARTERLY
from valuesieve.functions.conversion import to_day, to_number
from valuesieve.sources.documents import (
    EARNINGS,
    parse_documents,
    build_record_schema,
    section,
)


def parse_earnings_records(
    documents: DataFrame, frequencies: Sequence[str] = FREQUENCIES
) -> DataFrame:
    """Parse every readable document into one typed row per earnings record, as reported."""
    record_schemas = {
        EARNINGS: build_record_schema(["date", *EARNINGS_FIGURES.values()])
    }
    sections = (
        struct(
            lit(frequency).alias("frequency"),
            section(EARNINGS, frequency).alias("records"),
        )
        for frequency in frequencies
    )
    record = col("record")
    return (
        parse_documents(documents, record_schemas, frequencies)
        .select("symbol", inline(array(*sections)))
        .select("symbol", "frequency", explode("records").alias("record_key", "record"))
        .filter(record.isNotNull())
        .select(
            "symbol",
            "frequency",
            "record_key",
            to_day(record["date"]).alias("period_end"),
            *(
                to_number(record[field]).alias(name)
                for name, field in EARNINGS_FIGURES.items()
            ),
        )
    )


def summarise_earnings_surprises(documents: DataFrame) -> DataFrame:
    """Summarise how often each company beat or missed its quarterly estimates.

    A symbol's records come from one document, which bounds its window partition and median input.
    """
    period_window = Window.partitionBy("symbol").orderBy("period_end", "record_key")
    is_superseded = lead("period_end").over(period_window).eqNullSafe(col("period_end"))
    is_beat = col("eps") > col("eps_estimate")
    last_non_beat = F.max(when(is_beat, 0).otherwise(col("quarter_no"))).over(
        period_window
    )
    return (
        parse_earnings_records(documents, [QUARTERLY])
        .filter(col("period_end").isNotNull())
        .withColumn("counts", ~is_superseded & is_beat.isNotNull())
        .filter("counts")
        .withColumn("quarter_no", row_number().over(period_window).cast("bigint"))
        .withColumn("beat_run", col("quarter_no") - last_non_beat)
        .groupBy("symbol")
        .agg(
            count("*").alias("quarter_count"),
            count_if(is_beat).alias("beat_count"),
            count_if(col("eps") < col("eps_estimate")).alias("miss_count"),
            F.max("beat_run").alias("longest_beat_run"),
            median("surprise_percent").alias("median_surprise_percent"),
        )
    )
