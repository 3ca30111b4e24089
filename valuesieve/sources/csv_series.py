"""Store each symbol's time series as one CSV string in a table, to avoid many small files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    from_csv,
    lit,
    raise_error,
    regexp_extract_all,
    sort_array,
    struct,
    substr,
    to_csv,
    when,
)
from pyspark.sql.types import StructType

from valuesieve.functions.evaluation import once
from valuesieve.sources.table_folder import CSV_OPTIONS, CSV_READ_OPTIONS

_CSV_RECORD = r'(?:[^"\n]++|"[^"]*+")++'


def to_csv_series(
    df: DataFrame, sort_column: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Serialise each symbol's ``columns`` (default: all) to a CSV ``body`` with a header.

    Rows are sorted by ``sort_column`` descending. The row count per symbol must be bounded, by the
    date range or the size of one download. Any other column must have one value per symbol and is
    returned alongside ``body``.
    """
    columns = columns or df.columns
    line = to_csv(struct(*columns), CSV_OPTIONS).alias("line")
    lines = sort_array(collect_list(struct(sort_column, line)), asc=False)["line"]
    body = concat(concat_ws("\n", lit(",".join(columns)), lines), lit("\n"))
    return df.groupBy("symbol", *df.drop("symbol", *columns).columns).agg(
        body.alias("body")
    )


def parse_csv_series(series: DataFrame, schema: str) -> DataFrame:
    """Parse ``to_csv_series`` output into rows. Fails if a header does not match ``schema``."""
    field_names = StructType.fromDDL(schema).names
    header = ",".join(field_names) + "\n"
    validated_body = when(
        col("body").startswith(header), substr("body", lit(len(header) + 1))
    )
    text = validated_body.otherwise(
        raise_error(lit(f"A stored series lacks the header {header}"))
    )
    records = explode(regexp_extract_all(text, lit(_CSV_RECORD), 0)).alias("record")
    parsed_record = once(from_csv("record", schema, CSV_READ_OPTIONS)).alias("cells")
    columns = (
        "symbol" if name == "symbol" else f"cells.{name}" for name in field_names
    )
    return (
        series.select("symbol", records)
        .select("symbol", parsed_record)
        .select(*columns)
    )
