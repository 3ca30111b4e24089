"""K-nearest-neighbour search for each symbol, without an all-pairs comparison.

1. Partition the vector space into cells with roughly equal numbers of points.
2. Use each point's home cell to compute a radius guaranteed to contain enough neighbours.
3. Probe every cell within that radius and merge the results.

Any number of symbols may share a vector. Each distinct vector is queried once, and only its first
few symbols are kept as candidates: ties go to the smaller symbol, so the rest can never be chosen.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from valuesieve.distributed import cells as geometry
from valuesieve.distributed.cells import DISTANCE_DECIMALS, TIE_MARGIN, Cells, nearest
from valuesieve.distributed.skew import salted_join
from valuesieve.workspace import materialize

POINTS_PER_CELL = 1024
_SAMPLES_PER_CELL = 32
_MAX_DEPTH = 16

# Pickle these two modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(geometry)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _to_vector_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pc.list_flatten(batch["vector"])
    return np.asarray(values).reshape(
        batch.num_rows, len(values) // max(batch.num_rows, 1)
    )


def _fit_cells(points_df: DataFrame, points_per_cell: int) -> Cells:
    """Fit cell boundaries on a sample whose size is bounded by ``_MAX_DEPTH``."""
    num_points = max(points_df.count(), 1)
    depth = min(_MAX_DEPTH, max(1, math.ceil(math.log2(num_points / points_per_cell))))
    fraction = min(1.0, _SAMPLES_PER_CELL * 2**depth / num_points)
    is_sampled = pmod(xxhash64("symbol"), 2**40) < fraction * 2**40
    sample = (
        points_df.filter(is_sampled).select("vector", "lot").toArrow().sort_by("lot")
    )
    return Cells.fit(_to_vector_matrix(sample), np.asarray(sample["lot"]), depth)


def _with_home_cell(points_df: DataFrame, cells: Cells) -> DataFrame:
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_ids = cells.home(_to_vector_matrix(batch), np.asarray(batch["lot"]))
            yield batch.append_column("cell", pa.array(cell_ids))

    return points_df.mapInArrow(
        assign_cells, f"{points_df.schema.toDDL()}, cell BIGINT"
    )


def _build_cell_probes(
    indexed_df: DataFrame, cells: Cells, k: int, reach: float
) -> DataFrame:
    """Return one row per distinct vector and cell to probe, with the search radius."""

    def build_probes(cell_points: pa.Table) -> pa.Table:
        queries = cell_points.filter(cell_points["seeks"])
        vectors = _to_vector_matrix(queries)
        radii = np.full(len(vectors), np.inf)
        if cell_points.num_rows >= k:
            max_distances = np.zeros(len(vectors))
            for query_idx, _, distances in nearest(
                vectors, _to_vector_matrix(cell_points), k, radii
            ):
                np.maximum.at(max_distances, query_idx, distances)
            radii = max_distances + TIE_MARGIN
        query_idx, cell_ids = cells.within(vectors, radii * reach)
        probes = queries.select(["symbol", "vector"]).take(query_idx)
        return probes.append_column("radius", [radii[query_idx]]).append_column(
            "cell", [cell_ids]
        )

    schema = "symbol STRING, vector ARRAY<DOUBLE>, radius DOUBLE, cell BIGINT"
    return indexed_df.groupBy("cell").applyInArrow(build_probes, schema)


def _search_cells(probes_df: DataFrame, indexed_df: DataFrame, k: int) -> DataFrame:
    """For each probe, return the cell's nearest candidates within the search radius."""

    def search_cell(probes: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("symbol")
        blocks = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        if candidates.num_rows:
            radii = np.asarray(probes["radius"])
            blocks += nearest(
                _to_vector_matrix(probes), _to_vector_matrix(candidates), k, radii
            )
        query_idx, candidate_idx, distances = map(np.concatenate, zip(*blocks))
        return pa.table(
            {
                "seeker": probes["symbol"].take(query_idx),
                "rounded": distances.round(DISTANCE_DECIMALS),
                "peer_symbol": candidates["symbol"].take(candidate_idx),
                "distance": distances,
            }
        )

    schema = "seeker STRING, rounded DOUBLE, peer_symbol STRING, distance DOUBLE"
    candidates_df = indexed_df.select("symbol", "vector", col("cell").alias("home"))
    return (
        probes_df.groupBy("cell")
        .cogroup(candidates_df.groupBy("home"))
        .applyInArrow(search_cell, schema)
    )


def nearest_neighbours(
    points_df: DataFrame,
    k: int,
    *,
    reach: float = 1.0,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Find the ``k`` nearest other symbols for each ``symbol`` by Euclidean ``vector`` distance.

    The result is exact when ``reach`` is 1. A smaller value skips cells beyond that fraction of the
    search radius, which shuffles far less data but may miss some of the farthest neighbours.
    """
    k_with_self = k + 1
    points_df = materialize(points_df.select("symbol", "vector"))
    # Spark applies this window's row limit in each task before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("symbol"))
    candidates_df = materialize(
        points_df.withColumn("copy_no", row_number)
        .filter(col("copy_no") <= k_with_self)
        .withColumns({"seeks": col("copy_no") == 1, "lot": F.hash("symbol")})
        .drop("copy_no")
    )
    cells = _fit_cells(candidates_df, points_per_cell)
    indexed_df = _with_home_cell(candidates_df, cells)
    matches_df = _search_cells(
        _build_cell_probes(indexed_df, cells, k_with_self, reach),
        indexed_df,
        k_with_self,
    )

    distance_window = Window.partitionBy("seeker").orderBy("rounded", "peer_symbol")
    peer_struct = struct("rounded", "peer_symbol", "distance")
    queries_df = candidates_df.filter("seeks").select(
        col("symbol").alias("seeker"), "vector"
    )
    top_k_df = (
        matches_df.withColumn("place", F.row_number().over(distance_window))
        .filter(col("place") <= k_with_self)
        .groupBy("seeker")
        .agg(sort_array(collect_list(peer_struct)).alias("peers"))
        .join(queries_df, "seeker")
    )
    other_peers = F.filter("peers", lambda peer: peer["peer_symbol"] != col("symbol"))
    return (
        salted_join(points_df, top_k_df, ["vector"], spread_by="symbol")
        .select(
            "symbol", posexplode(F.slice(other_peers, 1, k)).alias("position", "peer")
        )
        .withColumn("place", col("position") + 1)
        .select("symbol", "place", "peer.peer_symbol", "peer.distance")
    )
