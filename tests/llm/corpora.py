"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from valuesieve.workspace import small_table

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
TEXT_SCHEMA = "doc_id BIGINT, text STRING"


def generate_text(seed, num_words, syllables="ka lo mi nu pe ra si to vu we"):
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "12 345 !!! ...",
    "ÉCOLE école\N{NO-BREAK SPACE}straße 日本語 \N{GRINNING FACE} a\x00b",
    "x" * 200_000,
    "again " * 30_000,
    generate_text(0, 60_000),
    "  padded\n\nlines \t of text  ",
]


def make_df(spark, rows, schema=TEXT_SCHEMA):
    return small_table(spark, rows, schema).repartition(3)


def with_conflicting_columns(df, *names):
    """Add string columns whose names collide with an operator's intermediate or output columns."""
    return df.withColumns({name: lit("clash") for name in (*names, "odd.name")})


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def by_id(result, key="doc_id"):
    rows = result.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def get_executed_plan(result):
    """Execute a DataFrame and return its final physical plan as a string."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
