"""Pack documents into training sequences with first-fit decreasing bin packing.

Documents are split only when they exceed the sequence length. Chunks are hash-partitioned into
groups, so each group has a representative mix of lengths and is packed independently in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from valuesieve.llm.frames import ROW_TAG, text_slices, with_row_tags
from valuesieve.llm.tokens import ID_TYPE, Encoder, read_tokenizer

GROUP_BYTES = 8 << 20
# Per-row memory overhead in a task, excluding the text.
_ROW_BYTES = 64
# Larger encoding batches contain a higher proportion of repeated words.
_ENCODE_BATCH_BYTES = 4 << 20
_CHUNK_SCHEMA = "start BIGINT, length BIGINT, doc_tokens BIGINT, token_ids BINARY"
_CHUNK_KEY = ("doc_id", ROW_TAG, "start", "length")
_PLACEMENT_SCHEMA = "sequence_id BIGINT, offset BIGINT"


class TournamentTree:
    """Track the remaining capacity of each bin. Internal nodes store their subtree's maximum."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin with enough space; return the bin index and offset."""
        remaining, node = self._room, 1
        if size > remaining[node]:
            raise ValueError(f"No bin has room for an item of size {size}.")
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> np.ndarray:
    """Return a (bin index, offset) row per item. Items of equal size are placed in input order."""
    tree = TournamentTree(len(sizes), capacity)
    placements = np.empty((len(sizes), 2), np.int64)
    for index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        placements[index] = tree.place(sizes[index])
    return placements


def _split_into_chunks(
    docs: pa.RecordBatch, encoded: list[bytes], max_tokens: int
) -> pa.RecordBatch:
    id_size = ID_TYPE.itemsize
    token_counts = np.array([len(ids) // id_size for ids in encoded])
    splits = [
        (row, start)
        for row, count in enumerate(token_counts)
        for start in range(0, count, max_tokens)
    ]
    row_indices, starts = np.array(splits).T
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(row_indices),
            ROW_TAG: docs[ROW_TAG].take(row_indices),
            "start": starts,
            "length": np.minimum(token_counts[row_indices] - starts, max_tokens),
            "doc_tokens": token_counts[row_indices],
            "token_ids": [
                encoded[row][start * id_size : (start + max_tokens) * id_size]
                for row, start in splits
            ],
        }
    )


def tokenize_and_chunk(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    max_tokens: int = 2048,
    end_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of at most ``max_tokens``.

    Each chunk has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``token_ids``, encoded as
    little-endian 32-bit integers. Null or empty text produces one chunk containing only ``end_id``.
    ``row_tag`` distinguishes documents when hundreds share an id, and is otherwise 0.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    end_token = np.array(end_id, ID_TYPE).tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json)
            for row_slice in text_slices(batch["text"], _ENCODE_BATCH_BYTES):
                encoded = [
                    ids + end_token
                    for ids in encoder.encode(batch["text"][row_slice].to_pylist())
                ]
                yield _split_into_chunks(batch[row_slice], encoded, max_tokens)

    utf8_text = make_valid_utf8(coalesce(col(text), lit(""))).cast("binary")
    texts = docs.select(col(doc_id).alias("doc_id"), utf8_text.alias("text"))
    schema = f"doc_id {texts.dtypes[0][1]}, {ROW_TAG} BIGINT, {_CHUNK_SCHEMA}"
    return with_row_tags(texts).mapInArrow(tokenize_partition, schema)


def estimate_group_count(
    docs: DataFrame, *, text: str = "text", group_bytes: int = GROUP_BYTES
) -> int:
    """Return the group count for about ``group_bytes`` of text per group, to bound task memory."""
    total_bytes = docs.agg(
        F.sum(coalesce(octet_length(text), lit(0)) + _ROW_BYTES)
    ).first()[0]
    return max(math.ceil((total_bytes or 0) / group_bytes), 1)


def pack_chunks(
    chunks: DataFrame, num_groups: int, *, max_tokens: int = 2048, seed: int = 0
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, replacing any columns with those names.

    ``chunks`` must have ``doc_id``, ``start`` and ``length``. Sequences are filled contiguously
    from offset 0. Ties in length are broken by id and start. Duplicate rows and null ids are packed
    normally, and an optional ``row_tag`` column salts them across groups. The result does not
    depend on how ``chunks`` is partitioned.
    """
    placement_schema = StructType.fromDDL(_PLACEMENT_SCHEMA)
    input_cols = chunks.drop(*placement_schema.names).columns
    # Grouped map UDFs do not support all column names, so alias pass-through columns by position.
    safe_cols = (
        name if name in _CHUNK_KEY else f"column_{i}"
        for i, name in enumerate(input_cols)
    )
    chunks = chunks.drop(*placement_schema.names).toDF(*safe_cols)
    key_cols = [name for name in _CHUNK_KEY if name in input_cols]

    def pack_group(group_key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in key_cols])
        bins, offsets = first_fit_decreasing(table["length"].to_pylist(), max_tokens).T
        table = table.append_column(
            "sequence_id", pa.array(bins * num_groups + group_key[0].as_py())
        )
        return table.append_column("offset", pa.array(offsets))

    group_id = pmod(xxhash64(lit(seed), *key_cols), lit(num_groups))
    packed = chunks.groupBy(group_id).applyInArrow(
        pack_group, StructType([*chunks.schema, *placement_schema])
    )
    return packed.toDF(*input_cols, *placement_schema.names)


def build_padded_sequences(
    packed: DataFrame, *, max_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``n_tokens``, chunk ``offsets`` and padded ``token_ids`` for each ``sequence_id``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        rpad(token_ids, max_tokens * ID_TYPE.itemsize, padding).alias("token_ids"),
    )
