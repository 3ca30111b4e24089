"""Approximate cosine nearest-neighbour search using shifted Hilbert curves (Liao et al., 2001).

Vectors and queries are ranked along each curve by range partitioning, and each ordering is split
into equal-sized windows. A query searches its own window and the neighbouring ones. The top
candidates are merged across all curves and reranked by exact cosine similarity.

The search radius (``reach``) depends on the data, so it is calibrated: a bounded sample of queries
is answered by brute force, and the smallest radius that meets the target recall on it is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    collect_list,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from valuesieve.distributed.ranking import with_rank
from valuesieve.distributed.skew import salted_join
from valuesieve.llm.frames import lot, to_numpy_columns
from valuesieve.llm.hilbert import ShiftedCurves
from valuesieve.workspace import materialize, small_table

_QUERY_BATCH_SIZE = 256
# Limits window growth by the number of values (vector components and scores) held in a task.
_MAX_WINDOW_VALUES = 8 << 20
# Rounding in matrix products varies with position, so near ties are rescored.
_ROUNDING_TOLERANCE = 1e-12
_PAIR_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours``, the search radius in rows along a curve (``reach``) and probe recall."""

    neighbours: DataFrame
    reach: int
    probe_recall: float


class _VectorBatch:
    """A batch of ``id`` and ``vector`` rows stored as a zero-padded matrix."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, dimensions: int) -> None:
        (self.ids,) = to_numpy_columns(rows, "id")
        lengths = pc.list_value_length(rows["vector"]).to_numpy()
        values = np.zeros((len(lengths), dimensions))
        values[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
            rows["vector"]
        ).to_numpy()
        # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values**2).sum(axis=1))
        self.units = self.values / self.norms[:, None]

    def nearest(self, queries: _VectorBatch, k: int) -> Iterator[pa.RecordBatch]:
        """Yield the ``k`` nearest vectors in this batch for each query."""
        for start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
            approx_scores = (
                queries.units[start : start + _QUERY_BATCH_SIZE] @ self.units.T
            )
            kth = max(len(self.ids) - k, 0)
            threshold = (
                np.partition(approx_scores, kth, axis=1)[:, kth, None]
                - _ROUNDING_TOLERANCE
            )
            query_idx, vector_idx = np.nonzero(approx_scores >= threshold)
            query_idx += start
            dot_products = (queries.values[query_idx] * self.values[vector_idx]).sum(
                axis=1
            )
            scores = dot_products / (queries.norms[query_idx] * self.norms[vector_idx])
            order = np.lexsort((self.ids[vector_idx], -scores, query_idx))
            top_k = order[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
            ]
            columns = [
                queries.ids[query_idx[top_k]],
                self.ids[vector_idx[top_k]],
                scores[top_k],
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _clean_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors_df = rows.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("vector", lambda value: value != 0)
    valid_df = vectors_df.filter(col("id").isNotNull() & is_finite & is_nonzero)
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _collect_sample(rows: DataFrame, total_rows: int, max_rows: int) -> pa.Table:
    return (
        rows.filter(lot("id") < 2 * max_rows / total_rows)
        .orderBy(lot("id"))
        .limit(max_rows)
        .toArrow()
    )


def _rerank(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates for each query, deduplicating ``pairs``."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked_df = pairs.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(col("rank") <= k).distinct()


def _compute_curve_positions(
    entries_df: DataFrame, curves: ShiftedCurves, dimensions: int
) -> DataFrame:
    """Return ``places``, the rank along every curve, for each ``id`` and ``is_query``."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_columns = batch.select(["id", "is_query", "twin"])
            for curve, keys in enumerate(
                curves.keys(_VectorBatch(batch, dimensions).units)
            ):
                curve_batch = id_columns.append_column(
                    "curve", pa.repeat(curve, len(keys))
                )
                yield curve_batch.append_column("key", pa.array(keys))

    schema = "id BIGINT, is_query BOOLEAN, twin INT, curve BIGINT, key BIGINT"
    keys_df = entries_df.withColumn("twin", F.hash("vector")).mapInArrow(
        compute_keys, schema
    )
    sort_key = struct("key", "twin", "id", "is_query")
    ranked_df = with_rank(keys_df, "place", sort_key, spread_by="id", group=["curve"])
    ranks_by_curve = sort_array(collect_list(struct("curve", "place")))
    return materialize(
        ranked_df.groupBy("id", "is_query").agg(ranks_by_curve["place"].alias("places"))
    )


def _distances_along(places: DataFrame, pairs: DataFrame) -> np.ndarray:
    """Return each pair's minimum rank distance across all curves, in ascending order.

    ``pairs`` must be small enough to broadcast and collect.
    """
    endpoints = array(
        struct(col("query_id").alias("id"), lit(True).alias("is_query")),
        struct(col("vec_id").alias("id"), lit(False).alias("is_query")),
    )
    pair_positions_df = places.join(
        broadcast(pairs.select("*", inline(endpoints))), ["id", "is_query"]
    )
    distances = zip_with(F.min("places"), F.max("places"), lambda a, b: F.abs(a - b))
    min_distances_df = pair_positions_df.groupBy("query_id", "vec_id").agg(
        array_min(distances).alias("gap")
    )
    return np.sort([row.gap for row in min_distances_df.collect()])


def window_size(reach: int, min_rows: int, dimensions: int) -> int:
    """Return the number of rows per window.

    Windows grow with ``reach`` because a query is replicated to every window within that radius.
    """
    return max(
        min(reach // 2, _MAX_WINDOW_VALUES // (dimensions + _QUERY_BATCH_SIZE)),
        min_rows,
    )


def _assign_windows(
    positioned_df: DataFrame, reach: int, window_rows: int
) -> DataFrame:
    """Per curve, assign each vector to one ``window`` and each query to all within ``reach``."""
    radius = when(col("is_query"), reach).otherwise(0)
    first_window = floor(greatest(col("place") - radius, lit(0)) / window_rows)
    last_window = floor((col("place") + radius) / window_rows)
    window_id = col("along") * size("places") + col("curve")
    return (
        positioned_df.select("*", posexplode("places").alias("curve", "place"))
        .withColumn("along", explode(sequence(first_window, last_window)))
        .select("id", "vector", "is_query", window_id.alias("window"))
    )


def _search_windows(visits: DataFrame, k: int, dimensions: int) -> DataFrame:
    """Search one window at a time, buffering its vectors and streaming its queries."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_window = None
        buffer = []
        window_vectors = None
        for batch in batches:
            windows, is_query = to_numpy_columns(batch, "window", "is_query")
            boundaries = (np.flatnonzero(np.diff(2 * windows + is_query)) + 1).tolist()
            for start, end in zip(
                [0, *boundaries], [*boundaries, len(windows)], strict=True
            ):
                if windows[start] != current_window:
                    current_window = windows[start]
                    buffer = []
                    window_vectors = None
                if not is_query[start]:
                    buffer.append(batch[start:end])
                elif buffer:
                    window_vectors = window_vectors or _VectorBatch(
                        pa.Table.from_batches(buffer), dimensions
                    )
                    yield from window_vectors.nearest(
                        _VectorBatch(batch[start:end], dimensions), k
                    )

    sorted_df = visits.repartition("window").sortWithinPartitions("window", "is_query")
    return sorted_df.mapInArrow(search_partition, _PAIR_SCHEMA)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    recall: float = 0.95,
    curves: int = 8,
    axes: int = 12,
    window_rows: int = 1024,
    sample_rows: int = 4096,
    probe_queries: int = 256,
    seed: int = 0,
) -> SearchResult:
    """Find each query's ``k`` nearest vectors: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Every row is indexed. A sample of ``sample_rows`` rows scales the axes, and ``probe_queries``
    queries calibrate the search radius to the target ``recall``. A query never matches the row with
    its own id, and ties resolve to the smaller id. Rows are dropped if the id is null, or if the
    vector is null, zero or has a null or non-finite component. Rows are deduplicated by id, keeping
    the lexicographically smallest vector. Shorter vectors are zero-padded, and other columns are
    ignored.
    """
    # Among duplicate vectors, only the k + 1 smallest ids can appear in a result, so drop the rest.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    ranked_df = _clean_vectors(vectors, vec_id, vector).withColumn(
        "copy", duplicate_rank
    )
    # Search duplicate queries once, fetching an extra neighbour since self-matches are excluded.
    valid_queries_df = materialize(_clean_vectors(queries, vec_id, vector))
    distinct_queries_df = valid_queries_df.groupBy("vector").agg(
        F.min("id").alias("searched_id")
    )
    entries_df = materialize(
        ranked_df.filter(col("copy") <= k + 1)
        .select("id", "vector", lit(False).alias("is_query"))
        .union(distinct_queries_df.select("searched_id", "vector", lit(True)))
    )
    is_query = col("is_query")
    n_vectors, n_queries, dimensions = entries_df.agg(
        count_if(~is_query), count_if(is_query), F.max(size("vector"))
    ).first()
    if not (n_vectors and n_queries):
        return SearchResult(
            _rerank(small_table(vectors.sparkSession, [], _PAIR_SCHEMA), k), 0, 1.0
        )

    sample = _VectorBatch(
        _collect_sample(entries_df, n_vectors + n_queries, sample_rows), dimensions
    )
    positions_df = _compute_curve_positions(
        entries_df, ShiftedCurves(sample.units, curves, axes, seed), dimensions
    )
    probes = _VectorBatch(
        _collect_sample(entries_df.filter(is_query), n_queries, probe_queries),
        dimensions,
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _VectorBatch(batch, dimensions).nearest(probes, k + 1)

    is_not_self_match = col("query_id") != col("vec_id")
    ground_truth_df = _rerank(
        entries_df.filter(~is_query)
        .mapInArrow(brute_force_search, _PAIR_SCHEMA)
        .filter(is_not_self_match),
        k,
    )
    distances = _distances_along(positions_df, materialize(ground_truth_df))
    reach = (
        int(distances[math.ceil(recall * len(distances)) - 1]) if len(distances) else 0
    )

    positioned_df = entries_df.join(positions_df, ["id", "is_query"])
    assignments_df = _assign_windows(
        positioned_df, reach, window_size(reach, window_rows, dimensions)
    )
    candidates_df = _rerank(_search_windows(assignments_df, k + 1, dimensions), k + 1)
    query_mapping_df = salted_join(
        valid_queries_df, distinct_queries_df, ["vector"], spread_by="id"
    ).drop("vector")
    candidates_df = candidates_df.withColumnRenamed("query_id", "searched_id")
    pairs = salted_join(
        query_mapping_df, candidates_df, ["searched_id"], spread_by="id"
    )
    neighbours = _rerank(
        pairs.withColumnRenamed("id", "query_id").filter(is_not_self_match), k
    )
    return SearchResult(
        neighbours, reach, float(np.mean(distances <= reach)) if len(distances) else 1.0
    )
