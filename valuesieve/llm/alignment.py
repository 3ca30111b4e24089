"""Align two tokenizations of the same texts for distillation or embedding transfer between models.

A byte-level BPE (A) and a SentencePiece model (B) split the same bytes at different offsets. Two
tokens are *linked* if their byte ranges overlap, and each connected component is a *group*: the
shortest span that both tokenizers cover with whole tokens. Every token points to the rightmost
token it overlaps. Pointer jumping then resolves each token to the last token of its group in a
logarithmic number of array operations, vectorized across many texts.

Alignment runs map-side. Only id pair counts are shuffled, and their number is bounded by the two
vocabulary sizes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    length,
    lit,
    pmod,
    split,
    struct,
    substring_index,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from valuesieve.distributed.skew import salted_join
from valuesieve.llm.frames import (
    ROW_TAG,
    select_utf8_texts,
    to_numpy_columns,
    text_slices,
    with_row_tags,
)
from valuesieve.llm.tokens import (
    ID_TYPE,
    Encoder,
    SentencePieceEncoder,
    WordwiseEncoder,
    read_piece_model,
    read_tokenizer,
)
from valuesieve.workspace import materialize

MAX_BROADCAST_PAIRS = 4_000_000
BLOCK_BYTES = 32 << 20
# Encoding benefits from repeated words in large batches; alignment from arrays that fit in cache.
_ENCODE_BATCH_BYTES = 2 << 20
_ALIGN_BATCH_BYTES = 128 << 10
_LINK_BATCH_BYTES = 256 << 10
_ID_BITS = 20
_SEPARATORS = (",", "|", ";", "")
_WITHIN_SIDE, _AFTER_A, _AFTER_B, _AFTER_TEXT = range(len(_SEPARATORS))
_ALIGNMENT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "groups", "links")
_SCORE_COLUMNS = ("n_best", "count_sum")
_PAIR_KEY = ["a_id", "b_id"]


class Overlaps(NamedTuple):
    """The group index of each A and B token, and the A and B token indices of each link."""

    a_groups: np.ndarray
    b_groups: np.ndarray
    a_linked: np.ndarray
    b_linked: np.ndarray


def compute_overlaps(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Overlaps:
    """Align two token sequences that cover the same bytes, given their positive byte lengths."""
    a = np.arange(len(a_sizes))
    b = np.arange(len(b_sizes))
    rightmost_b = np.repeat(b, b_sizes).take(np.cumsum(a_sizes) - 1)
    rightmost_a = np.repeat(a, a_sizes).take(np.cumsum(b_sizes) - 1)
    # Two tokens that end at the same offset point at each other; the A token is the terminal.
    is_terminal = rightmost_a.take(rightmost_b) == a
    successors = np.concatenate(
        [np.where(is_terminal, a, len(a) + rightmost_b), rightmost_a]
    )
    while not np.array_equal(
        next_successors := successors.take(successors), successors
    ):
        successors = next_successors
    groups = (np.cumsum(is_terminal) - 1).take(successors)
    # Of two overlapping tokens, the one that ends first points to the other.
    ends_first = np.flatnonzero(rightmost_b.take(rightmost_a) != b)
    linked = np.concatenate([a, rightmost_a.take(ends_first)]), np.concatenate(
        [rightmost_b, ends_first]
    )
    return Overlaps(groups[: len(a)], groups[len(a) :], *linked)


def _concat_binary_parts(parts: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate consecutive binary ``parts`` into one value per entry of ``counts``, zero-copy."""
    _, offsets, data = parts.buffers()
    merged_offsets = np.frombuffer(offsets, np.int32)[np.cumsum(np.r_[0, counts])]
    return pa.Array.from_buffers(
        parts.type, len(counts), [None, pa.py_buffer(merged_offsets), data]
    )


class _TokenBatch(NamedTuple):
    """Flattened token ids and byte lengths for a batch of texts, with the token count per text."""

    ids: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> _TokenBatch:
        token_mask = np.repeat(text_mask, self.counts)
        return _TokenBatch(
            self.ids[token_mask], self.sizes[token_mask], self.counts * text_mask
        )


class _TokenizerAdapter:
    """Wraps a tokenizer together with the bytes of each vocabulary entry."""

    def __init__(self, encoder: WordwiseEncoder) -> None:
        self.encode = encoder.encode
        self.spellings = pa.array(encoder.spellings(), pa.binary())
        self._sizes = pc.binary_length(self.spellings).to_numpy().astype(np.int64)
        if len(self.spellings) > 1 << _ID_BITS:
            raise ValueError(f"A vocabulary may have at most {1 << _ID_BITS} entries.")

    def tokens(
        self, encoded: list[bytes], texts: list[bytes]
    ) -> tuple[_TokenBatch, np.ndarray]:
        """Return the token batch and a mask of the texts that round-trip exactly."""
        ids = np.frombuffer(b"".join(encoded), ID_TYPE).astype(np.int64)
        counts = (
            np.array([len(packed_ids) for packed_ids in encoded]) // ID_TYPE.itemsize
        )
        is_exact = pc.equal(
            _concat_binary_parts(self.spellings.take(ids), counts),
            pa.array(texts, pa.binary()),
        )
        return _TokenBatch(ids, self._sizes.take(ids), counts), is_exact.to_numpy(
            zero_copy_only=False
        )


class Aligner:
    """Computes the ``align_tokens`` output columns for valid UTF-8 texts."""

    def __init__(self, tokenizer_json: str, piece_model: bytes) -> None:
        self._a = _TokenizerAdapter(Encoder(tokenizer_json, plain_specials=True))
        self._b = _TokenizerAdapter(SentencePieceEncoder(piece_model))
        ids = range(max(len(self._a.spellings), len(self._b.spellings)))
        self._marked_ids = pa.array(
            [f"{token_id}{sep}" for token_id in ids for sep in _SEPARATORS]
        )

    def align(self, texts: pa.Array) -> Iterator[tuple[slice, list]]:
        """Yield consecutive slices of ``texts``, each with its alignment columns."""
        prefixed = [text and b" " + text for text in texts.to_pylist()]
        a_ids = self._a.encode(prefixed)
        b_ids = self._b.encode(prefixed)
        for rows in text_slices(texts, _ALIGN_BATCH_BYTES):
            a, a_is_exact = self._a.tokens(a_ids[rows], prefixed[rows])
            b, b_is_exact = self._b.tokens(b_ids[rows], prefixed[rows])
            if not (is_exact := a_is_exact & b_is_exact).all():
                a, b = a.of_texts(is_exact), b.of_texts(is_exact)
            yield rows, self._columns(a, b)

    def _columns(self, a: _TokenBatch, b: _TokenBatch) -> list:
        # A text boundary is a group boundary on both sides, so the batch aligns as one sequence.
        overlaps = compute_overlaps(a.sizes, b.sizes)
        cumulative_groups = np.r_[0, overlaps.a_groups + 1].take(np.cumsum(a.counts))
        n_groups = np.diff(cumulative_groups, prepend=0)
        a_keys = np.repeat(np.arange(len(a.counts)) << _ID_BITS, a.counts) | a.ids
        links = a_keys.take(overlaps.a_linked) << _ID_BITS | b.ids.take(
            overlaps.b_linked
        )
        counts = [a.counts, b.counts, n_groups, a.counts + b.counts - n_groups]
        return [
            *counts,
            self._notation(a, b, overlaps),
            _pack_links(links, len(a.counts)),
        ]

    def _notation(self, a: _TokenBatch, b: _TokenBatch, overlaps: Overlaps) -> pa.Array:
        a_ends, b_ends = (
            np.cumsum(np.bincount(groups))
            for groups in (overlaps.a_groups, overlaps.b_groups)
        )
        b_starts = np.r_[0, b_ends][:-1]
        counts = a.counts + b.counts
        token_ids = np.empty(len(a.ids) + len(b.ids), np.int64)
        token_ids[np.arange(len(a.ids)) + b_starts.take(overlaps.a_groups)] = a.ids
        token_ids[np.arange(len(b.ids)) + a_ends.take(overlaps.b_groups)] = b.ids
        separators = np.full(len(token_ids), _WITHIN_SIDE, np.int8)
        separators[a_ends + b_starts - 1] = _AFTER_A
        separators[a_ends + b_ends - 1] = _AFTER_B
        separators[np.cumsum(counts)[counts > 0] - 1] = _AFTER_TEXT
        return _concat_binary_parts(
            self._marked_ids.take(token_ids * len(_SEPARATORS) + separators), counts
        )


def _split_pairs(pairs: np.ndarray) -> list[np.ndarray]:
    return [
        (bits & (1 << _ID_BITS) - 1).astype(np.int32)
        for bits in (pairs >> _ID_BITS, pairs)
    ]


def _pack_links(links: np.ndarray, texts: int) -> list[bytes]:
    """Serialize each text's distinct id pairs and their link counts, at about three bytes per pair.

    Bytes of equal significance are stored contiguously (byte planes) so that they compress well.
    """
    unique_links, link_counts = np.unique(links, return_counts=True)
    planes = np.stack(
        [*_split_pairs(unique_links), link_counts], axis=1, dtype="<i4"
    ).view(np.uint8)
    offsets = np.searchsorted(
        unique_links, np.arange(texts + 1) << 2 * _ID_BITS
    ).tolist()
    compress = zstandard.ZstdCompressor(1).compress
    return [
        compress(planes[start:end].tobytes("F"))
        for start, end in zip(offsets, offsets[1:])
    ]


def _unpack_links(
    links: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the pair keys, link counts and per-text offsets for each batch of texts."""
    decompress = zstandard.ZstdDecompressor().decompress
    for rows in text_slices(links, _LINK_BATCH_BYTES):
        packed = links[rows].to_pylist()
        planes = [
            np.frombuffer(decompress(blob), np.uint8).reshape(12, -1) for blob in packed
        ]
        a_ids, b_ids, link_counts = np.hstack(planes).T.copy().view("<i4").T
        offsets = np.cumsum([0, *(text_planes.shape[1] for text_planes in planes)])
        yield a_ids.astype(np.int64) << _ID_BITS | b_ids, link_counts, offsets


def align_tokens(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer_path: str | None = None,
    piece_model_path: str | None = None,
) -> DataFrame:
    """Align the two tokenizations of each document.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and ``links`` per row.
    Both tokenizers encode the text with a leading space and treat special tokens as plain text.
    ``groups`` lists all ids as ``a1,a2|b1;a3|b2,b3``, which ``group_ids`` parses into arrays.
    ``links`` holds the serialized id pairs used by ``count_pairs`` and ``score_links``.

    A text that is null, empty or fails to round-trip through either tokenizer has no tokens: its
    counts are 0 and ``groups`` is empty. Texts are never truncated. Rows are aligned independently,
    so duplicate rows and null ids get no special handling. Empty input produces empty output, and
    other columns are ignored.
    """
    vocabularies = read_tokenizer(tokenizer_path), read_piece_model(piece_model_path)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or Aligner(*vocabularies)
            for chunk in map(
                batch.__getitem__, text_slices(batch["text"], _ENCODE_BATCH_BYTES)
            ):
                for rows, columns in aligner.align(chunk["text"]):
                    yield pa.record_batch(
                        [chunk["doc_id"][rows], *columns],
                        ["doc_id", *_ALIGNMENT_COLUMNS],
                    )

    texts = select_utf8_texts(docs, doc_id, text)
    count_fields = ", ".join(f"{name} BIGINT" for name in _ALIGNMENT_COLUMNS[:4])
    schema = f"doc_id {texts.dtypes[0][1]}, {count_fields}, groups STRING, links BINARY"
    return texts.mapInArrow(align_partition, schema)


def group_ids(groups: Column) -> Column:
    """Parse ``groups`` into an array of structs with each group's ``a_ids`` and ``b_ids``."""

    def parse_group(group: Column) -> Column:
        a_ids, b_ids = (
            split(substring_index(group, "|", side), ",") for side in (1, -1)
        )
        return struct(a_ids, b_ids).cast("STRUCT<a_ids: ARRAY<INT>, b_ids: ARRAY<INT>>")

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Return each linked (``a_id``, ``b_id``) pair with its ``documents`` count and ``is_best``.

    The best pairs for an A id are those with the highest count, including ties; they map one
    vocabulary onto the other. Duplicate rows are each counted. Counts are pre-aggregated map-side.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, _, _ in _unpack_links(batch["links"]):
                unique_pairs, doc_counts = np.unique(pairs, return_counts=True)
                yield pa.record_batch(
                    [*_split_pairs(unique_pairs), doc_counts], [*_PAIR_KEY, "documents"]
                )

    max_doc_count = F.max("documents").over(Window.partitionBy("a_id"))
    return (
        aligned.select("links")
        .mapInArrow(count_partition, "a_id INT, b_id INT, documents BIGINT")
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("documents").alias("documents"))
        .withColumn("is_best", col("documents") == max_doc_count)
    )


def _compute_link_scores(links: pa.Array, pairs: pa.Table) -> Sequence[np.ndarray]:
    a_ids, b_ids, *weights = to_numpy_columns(pairs, *_PAIR_KEY, "is_best", "documents")
    lookup_keys = np.r_[a_ids.astype(np.int64) << _ID_BITS | b_ids, 1 << 2 * _ID_BITS]
    order = np.argsort(lookup_keys, kind="stable")
    lookup_keys, weights = lookup_keys[order], [
        np.r_[weight, 0][order] for weight in weights
    ]
    sums = []
    for pair_keys, link_counts, offsets in _unpack_links(links):
        indices = np.searchsorted(lookup_keys, pair_keys)
        link_counts = link_counts * (lookup_keys.take(indices) == pair_keys)
        sums.append(
            [
                np.diff(
                    np.r_[0, np.cumsum(weight.take(indices) * link_counts)][offsets]
                )
                for weight in weights
            ]
        )
    return np.hstack(sums)


def _score_batch(rows: pa.RecordBatch | pa.Table, pairs: pa.Table) -> dict:
    return {
        "row": rows["row"],
        **dict(
            zip(_SCORE_COLUMNS, _compute_link_scores(rows["links"], pairs), strict=True)
        ),
    }


def _score_in_blocks(
    rows: DataFrame, pairs: DataFrame, schema: StructType
) -> DataFrame:
    """Score documents in blocks, joining each block's distinct id pairs to ``pairs``."""

    def list_lookup_keys(block: tuple[pa.Scalar], block_rows: pa.Table) -> pa.Table:
        batch_keys = [
            np.unique(pair_keys)
            for pair_keys, _, _ in _unpack_links(block_rows["links"])
        ]
        unique_keys = np.unique(np.concatenate(batch_keys))
        return pa.table(
            [pa.repeat(block[0], len(unique_keys)), *_split_pairs(unique_keys)],
            ["block", *_PAIR_KEY],
        )

    def score_block(block_rows: pa.Table, matched_pairs: pa.Table) -> pa.Table:
        return pa.table(_score_batch(block_rows, matched_pairs))

    (total_bytes,) = rows.agg(F.sum(length("links"))).first()
    block = pmod(
        xxhash64("doc_id", ROW_TAG), lit(math.ceil((total_bytes or 1) / BLOCK_BYTES))
    )
    blocks = (
        with_row_tags(rows)
        .select(block.alias("block"), "row", "links")
        .groupBy("block")
    )
    lookup_keys = materialize(
        blocks.applyInArrow(list_lookup_keys, "block BIGINT, a_id INT, b_id INT")
    )
    matched_pairs = salted_join(lookup_keys, pairs, _PAIR_KEY, spread_by="block")
    return blocks.cogroup(matched_pairs.groupBy("block")).applyInArrow(
        score_block, schema
    )


def score_links(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Replace ``links`` with ``n_best`` (best-pair link count) and ``count_sum`` (summed counts).

    ``pairs`` is the output of ``count_pairs`` for this or another corpus. Unmatched links and rows
    without tokens score 0. Up to ``MAX_BROADCAST_PAIRS`` pairs are broadcast; larger tables are
    joined to blocks of rows, with the same result. Every row is scored, including duplicates. Other
    columns pass through, except that existing ``n_best`` and ``count_sum`` columns are overwritten.
    """
    nested = aligned.drop(*_SCORE_COLUMNS).select(struct("*").alias("row"))
    rows = nested.select(
        "row.doc_id", "row.links", col("row").dropFields("links").alias("row")
    )
    schema = rows.select(
        "row", *(lit(0).cast("long").alias(name) for name in _SCORE_COLUMNS)
    ).schema
    pairs = materialize(pairs.select(*_PAIR_KEY, "documents", "is_best"))
    if pairs.count() > MAX_BROADCAST_PAIRS:
        return _score_in_blocks(rows, pairs, schema).select("row.*", *_SCORE_COLUMNS)

    sorted_pairs = pairs.toArrow().sort_by([(name, "ascending") for name in _PAIR_KEY])
    broadcast_pairs = aligned.sparkSession.sparkContext.broadcast(sorted_pairs)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(_score_batch(batch, broadcast_pairs.value))
            for batch in batches
        )

    return rows.mapInArrow(score_partition, schema).select("row.*", *_SCORE_COLUMNS)
