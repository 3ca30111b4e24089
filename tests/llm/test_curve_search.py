import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tests.llm.corpora import make_df, table, with_conflicting_columns
from valuesieve.llm import curve_search, hilbert
from valuesieve.llm.curve_search import nearest_neighbours, window_size
from valuesieve.llm.hilbert import hilbert_keys
from valuesieve.llm.jobs import search_embeddings

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def compute_recall(neighbours, vectors, query_ids):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert all(
        row.score
        == pytest.approx(unit_vectors[row.query_id] @ unit_vectors[row.vec_id])
        for row in neighbours
    )
    assert sorted(row[:2] for row in neighbours) == list(
        product(query_ids, range(1, 6))
    )
    ground_truth = {
        (q, v)
        for q in query_ids
        for v in np.argsort(-unit_vectors @ unit_vectors[q])[1:6]
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in neighbours}) / len(
        ground_truth
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_window_size_grows_with_search_radius_up_to_task_memory_limit():
    assert [window_size(radius, 1024, 64) for radius in (0, 2000, 20_000)] == [
        1024,
        1024,
        10_000,
    ]
    assert 1024 < window_size(10**9, 1024, 4096) < window_size(10**9, 1024, 64) < 30_000


def test_clustered_vectors_need_only_small_search_radius(spark):
    rng = np.random.default_rng(0)
    vectors = np.tile(rng.normal(size=(300, 32)), (20, 1)) + rng.normal(
        0, 0.15, (6000, 32)
    )
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 7 = 0"), window_rows=32
    )
    assert result.reach < 60
    assert (
        compute_recall(result.neighbours.collect(), vectors, range(0, 6000, 7)) >= 0.9
    )


@pytest.mark.parametrize("is_scrambled", [False, True])
def test_only_locality_preserving_curves_reduce_comparisons_on_held_out_queries(
    spark, monkeypatch, is_scrambled
):
    def record_comparisons(windows_df, *args):
        pair_count = (count_if("is_query") * count_if(~col("is_query"))).alias("pairs")
        comparison_counts.extend(
            windows_df.groupBy("window").agg(pair_count).agg(F.sum("pairs")).first()
        )
        return search_windows(windows_df, *args)

    def record_probe_ids(positions_df, neighbours_df):
        probe_ids.update(row.query_id for row in neighbours_df.collect())
        return distances_along(positions_df, neighbours_df)

    class ScrambledCurves(hilbert.ShiftedCurves):
        def keys(self, unit_vectors):
            return (
                np.sin(1e9 * (unit_vectors @ self._bases)[..., 0]) * 2**40 + 2**40
            ).astype(np.int64)

    comparison_counts, probe_ids = [], set()
    search_windows = curve_search._search_windows
    distances_along = curve_search._distances_along
    monkeypatch.setattr(curve_search, "_search_windows", record_comparisons)
    monkeypatch.setattr(curve_search, "_distances_along", record_probe_ids)
    if is_scrambled:
        monkeypatch.setattr(curve_search, "ShiftedCurves", ScrambledCurves)
    rng = np.random.default_rng(1)
    vectors = np.tile(rng.normal(size=(300, 32)), (20, 1)) + rng.normal(
        0, 0.15, (6000, 32)
    )
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 7 = 0"), window_rows=32
    )

    query_ids = range(0, 6000, 7)
    held_out_rows = [
        row for row in result.neighbours.collect() if row.query_id not in probe_ids
    ]
    assert 0 < len(probe_ids) < len(query_ids) / 2
    assert (
        compute_recall(held_out_rows, vectors, sorted(set(query_ids) - probe_ids))
        >= 0.9
    )
    assert (
        sum(comparison_counts) > 0.25 * len(query_ids) * len(vectors)
    ) == is_scrambled


def test_breaks_ties_by_smallest_id_and_excludes_invalid_vectors(spark):
    rows = [(i, [3.0, 4.0]) for i in range(10, 400)] + [(10, [3.0, 4.0]), (9, [1e300])]
    rows += [(0, None), (1, []), (2, [0.0, -0.0]), (3, [1.0, None]), (None, [3.0, 4.0])]
    rows += [(4, [math.nan, 1.0]), (5, [math.inf, 1.0])]
    vectors_df = with_conflicting_columns(
        make_df(spark, rows, VECTOR_SCHEMA), "id", "vector", "place"
    )
    result = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 11 OR vec_id = 300"), k=2
    )
    assert sorted(map(tuple, result.neighbours.collect())) == [
        (9, 1, 10, pytest.approx(0.6)),
        (9, 2, 11, pytest.approx(0.6)),
        (10, 1, 11, 1.0),
        (10, 2, 12, 1.0),
        (300, 1, 10, 1.0),
        (300, 2, 11, 1.0),
    ]


def test_duplicate_queries_do_not_increase_search_radius(spark):
    distinct_vectors = np.random.default_rng(0).normal(size=(100, 2)).tolist()
    vectors_df = make_df(
        spark, list(enumerate(distinct_vectors + [[1.0, 2.0]] * 3000)), VECTOR_SCHEMA
    )
    result = nearest_neighbours(vectors_df, vectors_df, k=2, window_rows=16)
    assert result.reach < 50
    counts_df = result.neighbours.filter("query_id > 101").groupBy("vec_id").count()
    assert dict(counts_df.collect()) == {100: 2998, 101: 2998}


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_vectors(spark, count):
    vectors_df = make_df(
        spark, [(i, [1.0, i - 1.0]) for i in range(count)], VECTOR_SCHEMA
    )
    assert nearest_neighbours(vectors_df, vectors_df).neighbours.count() == count * (
        count - 1
    )


def test_job_meets_recall_target(spark, large_corpus):
    rows = sorted(table(large_corpus, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    neighbours = search_embeddings(spark, large_corpus).collect()
    assert compute_recall(neighbours, vectors, range(0, len(rows), 50)) >= 0.9
