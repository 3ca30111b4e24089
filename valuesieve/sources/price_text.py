"""Parse price histories from saved or freshly downloaded CSV text.

Spark's CSV reader applies one header to all files. Here every body has its own header, so lines and
fields are split with column expressions and the two required columns are located per body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    get,
    greatest,
    lit,
    posexplode_outer,
    replace,
    split,
    when,
)

from valuesieve.functions.conversion import to_day, to_number
from valuesieve.functions.evaluation import once
from valuesieve.sources.documents import OK

# The only two columns read from a price history.
DATE_HEADER = "Date"
CLOSE_HEADER = "Adjusted_close"

MISSING_COLUMNS = "missing_columns"
NO_PRICE_LINES = "no_price_lines"
UNREADABLE_PRICES = "unreadable_prices"
_SPLIT_COLUMNS = ("lines", "date_at", "close_at", "verdict")


def _parse_price_date(fields: Column) -> Column:
    return to_day(get(fields, col("date_at")))


def split_price_text(df: DataFrame, *, has_footer: bool) -> DataFrame:
    """Replace ``body`` with its data ``lines``, date and close column indexes, and a ``verdict``.

    Empty lines are skipped. With ``has_footer``, the last remaining line is dropped regardless of
    its content. The verdict is ``ok``, ``missing_columns`` or ``no_price_lines``.
    """
    passthrough_cols = df.drop("body").columns
    all_lines = array_remove(split(replace("body", lit("\r\n"), lit("\n")), "\n"), "")
    header = split(get("all_lines", 0), ",")
    num_data_lines = greatest(
        array_size("all_lines") - (2 if has_footer else 1), lit(0)
    )
    has_columns = (col("date_at") >= 0) & (col("close_at") >= 0)
    has_valid_date = exists(
        "lines", lambda line: _parse_price_date(split(line, ",")).isNotNull()
    )
    status = when(has_columns, when(has_valid_date, OK).otherwise(NO_PRICE_LINES))
    return (
        df.select(*passthrough_cols, once(all_lines).alias("all_lines"))
        .select(
            *passthrough_cols,
            F.slice("all_lines", 2, num_data_lines).alias("lines"),
            (array_position(header, DATE_HEADER) - 1).cast("int").alias("date_at"),
            (array_position(header, CLOSE_HEADER) - 1).cast("int").alias("close_at"),
        )
        .withColumn("verdict", status.otherwise(MISSING_COLUMNS))
    )


def price_lines(split_df: DataFrame) -> DataFrame:
    """Explode into one row per data line, plus one per invalid body, in a single pass.

    ``reason`` holds the rejection reason and is null for a line with a valid date. Only rejected
    lines keep their ``line_no`` and text.
    """
    passthrough_cols = split_df.drop(*_SPLIT_COLUMNS).columns
    status, line = col("verdict"), col("line")
    lines = when(status.isin(OK, NO_PRICE_LINES), col("lines")).otherwise(array())
    entries = when(status == OK, lines).otherwise(concat(lines, array(lit(None))))
    has_invalid_date = line.isNotNull() & col("price_date").isNull()
    return (
        split_df.select("*", posexplode_outer(entries).alias("index", "line"))
        .withColumn("cells", once(split("line", ",")))
        .withColumn("price_date", once(_parse_price_date(col("cells"))))
        .select(
            *passthrough_cols,
            "price_date",
            to_number(get("cells", col("close_at"))).alias("adjusted_close"),
            when(line.isNull(), status)
            .when(has_invalid_date, "bad_date")
            .alias("reason"),
            when(has_invalid_date, col("index") + 1).alias("line_no"),
            when(has_invalid_date, line).alias("line"),
        )
    )


def split_price_files(files_df: DataFrame) -> DataFrame:
    """Return ``price_lines`` for saved files, treating a null ``body`` as an unreadable file."""
    flagged_df = files_df.withColumn(
        "failure", when(col("body").isNull(), UNREADABLE_PRICES)
    )
    split_df = split_price_text(flagged_df, has_footer=False)
    status = coalesce("failure", "verdict")
    return price_lines(split_df.withColumn("verdict", status).drop("failure"))


def parse_price_rows(lines_df: DataFrame) -> DataFrame:
    """Return ``price_date`` and ``adjusted_close`` of lines with valid dates, keeping duplicates."""
    return lines_df.filter(col("reason").isNull()).drop("reason", "line_no", "line")


def price_rejects(lines_df: DataFrame) -> DataFrame:
    """Return invalid bodies and data lines without a valid date, each with its ``reason``."""
    return lines_df.filter(col("reason").isNotNull()).drop(
        "price_date", "adjusted_close"
    )
