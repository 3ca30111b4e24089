"""Best-fit decreasing sequence packing, with lower bounds that certify the optimality gap.

Only documents longer than a sequence are split (Ding et al., 2024). The pieces are
hash-partitioned, and each partition is packed in one task. Dual feasible functions give a lower
bound on the number of sequences a partition needs; a partition that reaches its bound is final.

Partitions above their bound are paired. Their partially filled sequences swap shorter documents for
longer ones, which fills some and concentrates the padding in others. One partition then takes all
full sequences and is provably optimal; the other takes the remaining documents and is repacked.
Packing operates only on lengths, never on the tokens themselves.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from valuesieve.distributed.skew import find_hot_keys, with_salt
from valuesieve.llm.frames import select_utf8_texts, to_numpy_columns, text_slices
from valuesieve.llm.tokens import ID_TYPE, read_tokenizer, make_worker_encoder_factory
from valuesieve.workspace import materialize, stage

PIECES_PER_PARTITION = 32_768
_PARTITIONS_PER_GROUP = 4096
_ENCODE_BATCH_BYTES = 4 << 20
_MAX_THRESHOLDS = 512
_ROUNDING_STEPS = 32
_PIECE_SCHEMA = "piece INT, start BIGINT, length BIGINT, token_ids BINARY"
_PLACEMENT_COLUMNS = (
    "key",
    "lot",
    "length",
    "partition",
    "bin",
    "offset",
    "sequences",
    "lower_bound",
)


class Packing(NamedTuple):
    """The packed ``pieces``, plus each partition's ``sequences`` count and ``lower_bound``."""

    pieces: DataFrame
    certificates: DataFrame


class _SizeBuckets:
    """Ids bucketed by size, with a bitmask of non-empty buckets for fast nearest-size lookups."""

    def __init__(self) -> None:
        self._filed: dict[int, dict[int, None]] = defaultdict(dict)
        self._sizes = 0

    def put(self, size: int, entry_id: int) -> None:
        self._filed[size][entry_id] = None
        self._sizes |= 1 << size

    def take(self, size: int, entry_id: int | None = None) -> int:
        """Remove and return ``entry_id``, defaulting to the last id added under ``size``."""
        bucket = self._filed[size]
        entry_id = next(reversed(bucket)) if entry_id is None else entry_id
        del bucket[entry_id]
        self._sizes ^= (not bucket) << size
        return entry_id

    def smallest_from(self, size: int) -> int | None:
        mask = self._sizes >> size
        return size + (mask & -mask).bit_length() - 1 if mask else None

    def largest_up_to(self, size: int) -> int:
        """Return the largest stored size not exceeding ``size``, or -1 if there is none."""
        return (self._sizes & (2 << size) - 1).bit_length() - 1


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, largest first, to the tightest bin that fits. Ties keep their input order."""
    bins = np.empty(len(sizes), np.int64)
    n_bins = 0
    bins_by_space = _SizeBuckets()
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        if free_space := bins_by_space.smallest_from(size):
            bin_id = bins_by_space.take(free_space)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item] = bin_id
        bins_by_space.put(free_space - size, bin_id)
    return bins


def dual_feasible_weights(
    sizes: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield dual feasible weights for ``sizes``, each with a limit on a bin's total weight."""
    half_capacity = max(capacity // 2, 1)
    free_space = capacity - sizes
    for k in np.unique(
        np.linspace(1, half_capacity, _MAX_THRESHOLDS).round().astype(int)
    ).tolist():
        # Martello and Toth (1990): ignore items below k; round up those leaving less than k free.
        yield np.where(free_space < k, capacity, sizes * (sizes >= k)), capacity
        # Carlier, Clautiaux and Moukrim (2007): count the blocks of size k that an item consumes.
        n_blocks = capacity // k
        used_blocks = np.where(
            sizes > free_space, n_blocks - free_space // k, sizes // k
        )
        yield np.where(sizes == free_space, n_blocks, 2 * used_blocks), 2 * n_blocks
    for k in range(1, _ROUNDING_STEPS + 1):
        # Fekete and Schepers (2001): round down to steps of 1/(k + 1) of a bin, each weighted 1/k.
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        yield np.where(remainder == 0, sizes * k, steps * capacity), capacity * k


def bin_count_lower_bound(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the bins needed to pack ``counts[i]`` items of each ``sizes[i]``."""
    weightings = dual_feasible_weights(sizes, capacity)
    return max(-(-int(weights @ counts) // limit) for weights, limit in weightings)


def improve_by_swaps(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Return the bin assignments after swapping items between partially filled bins.

    Bins are processed fullest first. Each repeatedly swaps an item for the largest item from a
    later bin that fits in its place, until no swap reduces its free space.
    """
    free_space = (capacity - np.bincount(bins, sizes)).astype(int).tolist()
    item_sizes = sizes.tolist()
    item_bins = bins.tolist()
    items_by_bin = defaultdict(list)
    candidates = _SizeBuckets()
    for item, bin_id in enumerate(item_bins):
        if free_space[bin_id]:
            items_by_bin[bin_id].append(item)
            candidates.put(item_sizes[item], item)

    def compute_gain(item: int) -> int:
        return (
            candidates.largest_up_to(item_sizes[item] + free_space[item_bins[item]])
            - item_sizes[item]
        )

    def move_item(item: int, target_bin: int) -> None:
        items_by_bin[item_bins[item]].remove(item)
        free_space[item_bins[item]] += item_sizes[item]
        items_by_bin[target_bin].append(item)
        free_space[target_bin] -= item_sizes[item]
        item_bins[item] = target_bin

    for bin_id in sorted(items_by_bin, key=free_space.__getitem__):
        for item in items_by_bin[bin_id]:
            candidates.take(item_sizes[item], item)
        while (
            best_gain := compute_gain(
                outgoing := max(items_by_bin[bin_id], key=compute_gain)
            )
        ) > 0:
            incoming = candidates.take(item_sizes[outgoing] + best_gain)
            candidates.put(item_sizes[outgoing], outgoing)
            move_item(outgoing, item_bins[incoming])
            move_item(incoming, bin_id)
    return np.array(item_bins)


def _build_placement_table(
    items: pa.Table, partition: int, bins: np.ndarray, capacity: int
) -> pa.Table:
    """Build a partition's placements, with bins renumbered from 0 and filled in row order."""
    order = np.argsort(bins, kind="stable")
    _, bin_starts, bins = np.unique(bins[order], return_index=True, return_inverse=True)
    keys, identity_hashes, sizes = to_numpy_columns(
        items.take(order), "key", "lot", "length"
    )
    offsets = np.cumsum(sizes) - sizes
    lower_bound = bin_count_lower_bound(*np.unique(sizes, return_counts=True), capacity)
    placement = np.broadcast_arrays(
        partition,
        bins,
        offsets - offsets[bin_starts][bins],
        len(bin_starts),
        lower_bound,
    )
    return pa.table(
        [keys, identity_hashes, sizes, *placement], names=_PLACEMENT_COLUMNS
    )


def _sort_items(items: pa.Table) -> pa.Table:
    return items.sort_by([("lot", "ascending"), ("key", "ascending")])


def _pack_partition(items: pa.Table, capacity: int) -> pa.Table:
    items = _sort_items(items)
    bins = best_fit_decreasing(*to_numpy_columns(items, "length"), capacity)
    return _build_placement_table(items, items["partition"][0].as_py(), bins, capacity)


def _repack_partition_pair(items: pa.Table, capacity: int) -> pa.Table:
    """Swap items across two partitions, then repack partially filled bins unless that adds bins."""
    items = _sort_items(items)
    sizes, partition_ids, bins = to_numpy_columns(items, "length", "partition", "bin")
    first_id = partition_ids.min()
    second_id = partition_ids.max()
    if first_id == second_id:
        return items.select(_PLACEMENT_COLUMNS)
    bins = improve_by_swaps(sizes, 2 * bins + (partition_ids == second_id), capacity)
    is_full = np.bincount(bins, sizes)[bins] == capacity
    repacked_bins = best_fit_decreasing(sizes[~is_full], capacity)
    best_bins = min(
        repacked_bins, bins[~is_full], key=lambda bin_ids: len(np.unique(bin_ids))
    )
    finalized = _build_placement_table(
        items.filter(is_full), first_id, bins[is_full], capacity
    )
    return pa.concat_tables(
        [
            finalized,
            _build_placement_table(
                items.filter(~is_full), second_id, best_bins, capacity
            ),
        ]
    )


def _pair_partitions(partitions: DataFrame) -> DataFrame:
    """Assign a shared ``pair`` id to every two consecutive partitions within a partition group."""
    group_id = floor(col("partition") / _PARTITIONS_PER_GROUP)
    rank = row_number().over(Window.partitionBy(group_id).orderBy("partition"))
    return partitions.withColumn(
        "pair", group_id * _PARTITIONS_PER_GROUP + ceil(rank / 2)
    )


def _assign_bins(items: DataFrame, capacity: int, exchanges: int) -> DataFrame:
    schema = ", ".join(f"{name} BIGINT" for name in _PLACEMENT_COLUMNS)
    packed = items.groupBy("partition").applyInArrow(
        lambda rows: _pack_partition(rows, capacity), schema
    )
    placements, finalized = materialize(packed), []
    has_gap = col("sequences") > col("lower_bound")
    for _ in range(exchanges):
        partitions_with_gap = materialize(
            placements.filter(has_gap).select("partition").distinct()
        )
        if partitions_with_gap.count() < 2:
            break
        pairs = placements.join(
            _pair_partitions(partitions_with_gap), "partition"
        ).groupBy("pair")
        finalized.append(placements.filter(~has_gap))
        placements = materialize(
            pairs.applyInArrow(
                lambda rows: _repack_partition_pair(rows, capacity), schema
            )
        )
    return reduce(DataFrame.union, finalized, placements)


def pack_with_lower_bounds(
    pieces: DataFrame,
    *,
    max_tokens: int = 1024,
    identity: Sequence[str] = ("doc_id", "piece"),
    partition_pieces: int = PIECES_PER_PARTITION,
    exchanges: int = 4,
) -> Packing:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Every ``length`` must be between 1 and ``max_tokens``. A task initially holds about
    ``partition_pieces`` lengths, which can grow by a factor of up to ``2 ** exchanges``.
    An exchange round never increases the sequence count.

    The ``identity`` columns assign pieces to partitions and break ties in length, so the result
    for distinct pieces is independent of input partitioning. Duplicate rows and rows with null ids
    are all packed, and are salted to avoid skew. Empty input produces empty output. Existing
    ``sequence_id`` and ``offset`` columns are overwritten, and other columns pass through.
    """
    row = struct("*").alias("row")
    identity_hash = xxhash64(*identity).alias("lot")
    length = col("length").cast("long")
    key = monotonically_increasing_id().alias("key")
    keyed = stage(
        pieces.drop("sequence_id", "offset").select(row, identity_hash, length, key)
    )
    items = keyed.drop("row")
    n_pieces, n_valid = items.agg(
        count("*"), count_if(length.between(1, max_tokens))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length between 1 and {max_tokens}."
        )

    n_partitions = max(math.ceil(n_pieces / partition_pieces), 1)
    hot_keys = find_hot_keys(items, ["lot"], max(partition_pieces // 16, 1))
    partitioned = with_salt(items, hot_keys, ["lot"], spread_by="key").withColumn(
        "partition", pmod(xxhash64("lot", "salt"), lit(n_partitions))
    )
    placements = _assign_bins(partitioned, max_tokens, exchanges)
    sequence_id = (col("bin") * n_partitions + col("partition")).alias("sequence_id")
    return Packing(
        keyed.join(placements.hint("merge"), "key").select(
            "row.*", sequence_id, "offset"
        ),
        placements.select("partition", "sequences", "lower_bound").distinct(),
    )


def sequence_count_lower_bound(pieces: DataFrame, *, max_tokens: int = 1024) -> int:
    """Compute a global lower bound on the sequence count from a histogram of piece lengths."""
    histogram = (
        pieces.groupBy(col("length").cast("long").alias("length")).count().toArrow()
    )
    return bin_count_lower_bound(
        *to_numpy_columns(histogram, "length", "count"), max_tokens
    )


def _pieces(doc_ids: pa.Array, encoded: list[bytes], max_tokens: int) -> pa.RecordBatch:
    token_counts = np.array([len(ids) for ids in encoded]) // ID_TYPE.itemsize
    piece_counts = -(-token_counts // max_tokens)
    doc_indices = np.repeat(np.arange(len(encoded)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    )
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
    )
    lengths = np.minimum(ends, max_tokens)
    byte_offsets = (np.cumsum(np.r_[0, lengths]) * ID_TYPE.itemsize).tolist()
    token_ids = list(
        map(b"".join(encoded).__getitem__, map(slice, byte_offsets, byte_offsets[1:]))
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        ends - lengths,
        lengths,
        token_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "token_ids"])


def chunk_documents(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    max_tokens: int = 1024,
    end_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of ``max_tokens`` tokens.

    Only a document's first piece may be shorter. Each piece has ``doc_id``, a ``piece`` index,
    ``start``, ``length`` and ``token_ids`` as little-endian 32-bit integers. A null or empty text
    produces one piece containing only the end id, and texts are never truncated. Duplicate rows and
    rows with null ids are all chunked. Empty input produces empty output, and other columns are
    ignored.
    """
    get_encoder = make_worker_encoder_factory(
        docs.sparkSession, read_tokenizer(tokenizer_path)
    )
    eos_bytes = np.array(end_id, ID_TYPE).tobytes()

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], _ENCODE_BATCH_BYTES):
                encoded = get_encoder().encode(batch["text"][rows].to_pylist())
                yield _pieces(
                    batch["doc_id"][rows],
                    [ids + eos_bytes for ids in encoded],
                    max_tokens,
                )

    texts = select_utf8_texts(docs, doc_id, text)
    return texts.mapInArrow(
        chunk_batches, f"doc_id {texts.dtypes[0][1]}, {_PIECE_SCHEMA}"
    )
