"""Helpers for running NumPy code over a text column while all other columns stay in the JVM."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from valuesieve.distributed.skew import find_hot_keys, salted_join
from valuesieve.functions.evaluation import once
from valuesieve.workspace import materialize

# Intermediate arrays use tens of times as much memory as the input text.
SLICE_BYTES = 1 << 20
ROW_TAG = "row_tag"
MAX_BROADCAST_VALUES = 100_000
_MAX_UNTAGGED_ROWS_PER_ID = 500


def text_bytes(text: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text), lit("")).cast("binary")


def select_utf8_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Select ``doc_id``, and ``text`` as the valid UTF-8 bytes tokenizers need (empty if null)."""
    utf8_bytes = make_valid_utf8(coalesce(col(text), lit(""))).cast("binary")
    return docs.select(col(doc_id).alias("doc_id"), utf8_bytes.alias("text"))


def lot(*values: Column | str) -> Column:
    """Hash ``values`` to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / lit(float(1 << 53))


def with_row_tags(rows: DataFrame) -> DataFrame:
    """Add a ``row_tag`` salt that distributes rows evenly when hashed with ``doc_id``.

    The tag is 0 unless hundreds of rows share an id, including null. Those rows may be exact
    duplicates, so every row then gets a unique tag, materialized to keep it stable across retries.
    """
    if (
        find_hot_keys(rows.select("doc_id"), ["doc_id"], _MAX_UNTAGGED_ROWS_PER_ID)
        is None
    ):
        return rows.withColumn(ROW_TAG, lit(0).cast("long"))
    return materialize(rows.withColumn(ROW_TAG, monotonically_increasing_id()))


def with_lookup_column(rows: DataFrame, column: str, table: DataFrame) -> DataFrame:
    """Look up ``column`` in a (key, value) ``table`` and add or replace the value column.

    The join is null-safe, and unmatched rows get null. A small lookup table is broadcast; for a
    large one, hot keys are salted.
    """
    key_col, value_col = table.columns
    table = materialize(table.select(xxhash64(key_col).alias("key"), value_col))
    keyed_df = rows.drop(value_col).select(
        struct("*").alias("row"), xxhash64(column).alias("key")
    )
    if table.count() <= MAX_BROADCAST_VALUES:
        return keyed_df.join(broadcast(table), "key", "left").select("row.*", value_col)
    hashed_df = keyed_df.withColumn("lot", F.hash(col("row").cast("string")))
    return salted_join(hashed_df, table, ["key"], spread_by="lot", how="left").select(
        "row.*", value_col
    )


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``slice_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slice_bytes)) + 1
    )
    boundaries = [0, *split_points.tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def apply_text_udf(
    batch_fn: Callable[..., Sequence], schema: str, text: str, *extra_columns: Column
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF and return a struct column with the given ``schema``.

    ``batch_fn`` receives a list of texts as bytes and a list for each of ``extra_columns``. It must
    return one sequence per struct field.
    """
    return_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in text_slices(columns[0]):
            values = batch_fn(*(column[row_slice].to_pylist() for column in columns))
            arrays = [
                pa.array(v, f.type) for v, f in zip(values, arrow_fields, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(chunks)

    return arrow_udf(process_batch, return_type)(text_bytes(text), *extra_columns)


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, once(fields))
    columns = {
        field: col(temp_col)[field]
        for field in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(columns).drop(temp_col)


def to_numpy_columns(rows: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]
