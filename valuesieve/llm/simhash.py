"""Near-duplicate detection with SimHash, using a grid join on per-segment bit counts.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segments'
set-bit counts. Flipping a bit moves the point by one step, so the Manhattan distance between two
points is a lower bound on the Hamming distance between their fingerprints. To find points within
distance ``k``, each is replicated to the unit grid cells within half that radius, so any such pair
shares at least one cell. Candidate pairs are then verified by exact Hamming distance.

Bit counts concentrate around their mean, which skews the join, so every cell is subdivided.
Fingerprints at most ``k`` bits apart agree on at least one of any ``k + 1`` disjoint bit masks, so
the masked bits are added to the join key. The grid gets finer as the corpus grows, which keeps the
join cost proportional to the corpus size.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_intdigest

from valuesieve.distributed.components import connected_components
from valuesieve.distributed.skew import salted_join
from valuesieve.llm.frames import apply_text_udf
from valuesieve.llm.words import TokenizedTexts
from valuesieve.workspace import materialize

FINGERPRINT_BITS = 64
_HASH_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def compute_simhashes(texts: list[bytes], shingle_words: int) -> np.ndarray:
    """Compute each text's fingerprint from the bits set in over half its XXH64 shingle hashes."""
    words = TokenizedTexts.of([text.lower() for text in texts])
    remaining = words.remaining()
    is_shingle_start = remaining >= shingle_words
    is_shingle_start[words.bounds[:-1][words.counts() > 0]] = True
    start_indices = np.flatnonzero(is_shingle_start)
    ends = (
        words.starts[
            start_indices + np.minimum(remaining[start_indices], shingle_words)
        ]
        - 1
    )
    shingles = map(
        words.data.__getitem__, map(slice, words.starts[start_indices].data, ends.data)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", len(start_indices)
    )

    text_indices = words.owners()[start_indices]
    bit_counts = [
        np.bincount(text_indices * 256 + byte, None, 256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _explode_to_nearby_cells(
    points: DataFrame, radius: int, segments: int
) -> DataFrame:
    """Explode each point to one row per grid ``cell`` within Manhattan distance ``radius``."""
    width = FINGERPRINT_BITS // segments
    strides = [(width + 1) ** axis for axis in range(segments)]
    base_cell = sum(
        bit_count(
            shiftrightunsigned("fingerprint", axis * width).bitwiseAND((1 << width) - 1)
        )
        * lit(stride).cast("long")
        for axis, stride in enumerate(strides)
    )
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * stride
            for offset in offsets
            for stride in strides
            for sign in (1, -1)
        }
    return (
        points.select("node", "fingerprint", base_cell.alias("cell"))
        .withColumn("move", explode(lit(np.array(sorted(offsets), np.int64))))
        .select("node", "fingerprint", (col("cell") + col("move")).alias("cell"))
    )


def _split_cells(point_cells: DataFrame, max_distance: int) -> DataFrame:
    """Subdivide cells by emitting one row per bit mask, hashing the masked bits into ``cell``."""
    n_masks = max_distance + 1
    masks = [
        sum(1 << bit for bit in range(i, FINGERPRINT_BITS, n_masks))
        for i in range(n_masks)
    ]
    subcell = xxhash64("cell", "mask", col("fingerprint").bitwiseAND(col("mask")))
    masked = point_cells.withColumn(
        "mask", explode(lit(np.array(masks, np.uint64).view(np.int64)))
    )
    return masked.select("node", "fingerprint", subcell.alias("cell"))


def estimate_random_collisions(
    n_points: int, max_distance: int, segments: int
) -> float:
    """Estimate how many unrelated points one exploded row joins, assuming uniform fingerprints."""
    shared_bits = FINGERPRINT_BITS / (max_distance + 1)
    free_bits = max(round((FINGERPRINT_BITS - shared_bits) / segments), 1)
    same_count_prob = math.comb(2 * free_bits, free_bits) / 4**free_bits
    n_cells = (2 * segments + 1) ** (max_distance // 2)
    return n_points * n_cells * same_count_prob**segments / 2**shared_bits


def choose_segment_count(n_points: int, max_distance: int) -> int:
    """Choose the coarsest (cheapest) grid with under one expected collision per exploded row."""
    return next(
        (
            n
            for n in (4, 8, 16)
            if estimate_random_collisions(n_points, max_distance, n) < 1
        ),
        32,
    )


def find_candidate_pairs(
    points: DataFrame, max_distance: int, segments: int
) -> DataFrame:
    """Self-join on ``cell``, pairing (``node``, ``fingerprint``) with (``neighbour``, ``other``)."""
    radii = max_distance - max_distance // 2, max_distance // 2
    left, right = (
        _split_cells(_explode_to_nearby_cells(points, radius, segments), max_distance)
        for radius in radii
    )
    return left.join(right.toDF("neighbour", "other", "cell").hint("merge"), "cell")


def find_hamming_pairs(
    points: DataFrame, max_distance: int, segments: int = 16
) -> DataFrame:
    """Return all pairs ``node`` < ``neighbour`` within Hamming distance ``max_distance``.

    ``points`` must have ``node`` and ``fingerprint`` columns and be unique on ``fingerprint``, so
    that a node's degree is bounded by the number of bit patterns within that distance. More
    ``segments`` give a finer grid, with fewer candidate pairs to verify but more cells per point.
    The result is the same.
    """
    if segments not in (2, 4, 8, 16, 32):
        raise ValueError("segments must be 2, 4, 8, 16 or 32")
    distance = bit_count(col("fingerprint").bitwiseXOR(col("other")))
    return (
        find_candidate_pairs(points, max_distance, segments)
        .filter((col("node") < col("neighbour")) & (distance <= max_distance))
        .select("node", "neighbour")
        .distinct()
    )


def cluster_by_simhash(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and near-duplicate ``component_id``.

    ``component_id`` is the smallest id in the connected component, where edges link fingerprints at
    most ``max_distance`` bits apart. Only ASCII letters are lower-cased. A text with too few words
    forms a single shingle. Null and empty texts have fingerprint 0, which is matched like any other.

    Duplicate rows are preserved, rows with a null id are dropped, and other columns are ignored.
    Texts are never truncated, and empty input produces empty output. ``segments`` affects only
    performance.
    """
    simhash = apply_text_udf(
        lambda texts: [compute_simhashes(texts, shingle_words)], "value BIGINT", text
    )
    fingerprints = materialize(
        docs.filter(col(doc_id).isNotNull())
        .select(col(doc_id).alias("doc_id"), simhash["value"].alias("fingerprint"))
        .hint("rebalance")
    )
    points = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    segments = segments or choose_segment_count(points.count(), max_distance)
    edges = materialize(find_hamming_pairs(points, max_distance, segments))
    components = materialize(
        connected_components(edges.union(edges.select("neighbour", "node")))
    )

    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    labelled_nodes = salted_join(components, min_ids, ["component"], spread_by="node")
    clusters = points.join(labelled_nodes, "node", "left").select(
        "fingerprint", coalesce("smallest", "node").alias("component_id")
    )
    clustered_docs = salted_join(
        fingerprints, clusters, ["fingerprint"], spread_by="doc_id"
    )
    return clustered_docs.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", **options
) -> DataFrame:
    """Keep the document with the smallest id in each ``cluster_by_simhash`` cluster, unchanged.

    Documents are identified by id, so every row with a retained id is kept, including duplicates.
    """
    clusters = cluster_by_simhash(docs, doc_id=doc_id, **options)
    canonical_ids = clusters.filter(col("doc_id") == col("component_id")).select(
        "component_id"
    )
    return docs.join(
        canonical_ids, docs[doc_id] == canonical_ids["component_id"], "left_semi"
    )
