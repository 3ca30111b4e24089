import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, table, with_conflicting_columns
from tests.llm.test_packing import encode_text, sequence_lengths, unpacked
from valuesieve.llm.best_fit import (
    best_fit_decreasing,
    chunk_documents,
    dual_feasible_weights,
    bin_count_lower_bound,
    sequence_count_lower_bound,
    pack_with_lower_bounds,
    improve_by_swaps,
)
from valuesieve.llm.jobs import pack_best_fit
from valuesieve.llm.tokens import read_tokenizer

PIECE_SCHEMA = "doc_id BIGINT, piece INT, length INT"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


def make_pieces_df(spark, lengths):
    return make_df(
        spark, [(i, 0, length) for i, length in enumerate(lengths)], PIECE_SCHEMA
    )


def reference_best_fit(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        if feasible_loads := [load for load in loads if load + size <= capacity]:
            loads[loads.index(max(feasible_loads))] += size
        else:
            loads.append(size)
    return sorted(loads)


def optimal_bin_count(sizes, capacity):
    packings = {()}
    for size in sizes:
        packings = {
            tuple(sorted((*loads[:i], load + size, *loads[i + 1 :])))
            for loads in packings
            for i, load in enumerate((*loads, 0))
            if load + size <= capacity
        }
    return min(map(len, packings))


def compute_lower_bound(sizes, capacity):
    return bin_count_lower_bound(
        *np.unique(np.array(sizes, int), return_counts=True), capacity
    )


@given(st.lists(st.integers(1, 20), max_size=70))
def test_best_fit_decreasing_matches_reference(sizes):
    bins = best_fit_decreasing(np.array(sizes, int), 20)
    assert sorted(np.bincount(bins, sizes)) == reference_best_fit(sizes, 20)


@pytest.mark.parametrize("capacity", [1, 2, 3, 12, 31, 64])
def test_dual_feasible_weights_never_exceed_bin_limit(capacity):
    for weights, limit in dual_feasible_weights(np.arange(1, capacity + 1), capacity):
        max_weights = [0]
        for load in range(1, capacity + 1):
            max_weights.append(max(weights[:load] + max_weights[::-1]))
        assert max(max_weights) <= limit


@settings(deadline=None)
@given(st.lists(st.integers(1, 17), max_size=9))
def test_lower_bound_is_between_volume_bound_and_optimum(sizes):
    assert (
        sum(sizes) / 17
        <= compute_lower_bound(sizes, 17)
        <= optimal_bin_count(sizes, 17)
    )


@pytest.mark.parametrize(("size", "bins"), [(513, 60), (342, 30), (257, 20), (205, 15)])
def test_lower_bound_accounts_for_unusable_capacity(size, bins):
    assert compute_lower_bound([size] * 60, 1024) == bins


def test_swaps_consolidate_free_capacity_into_one_bin():
    assert improve_by_swaps(
        np.array([6, 3, 4, 4]), np.array([0, 0, 1, 1]), 10
    ).tolist() == [0, 1, 1, 0]


@given(st.lists(st.integers(1, 20), min_size=1, max_size=70))
def test_swaps_respect_capacity_and_preserve_full_bins(sizes):
    bins = np.arange(len(sizes)) // 2
    before, after = (
        np.bincount(assignment, sizes)
        for assignment in (bins, improve_by_swaps(np.array(sizes), bins, 40))
    )
    assert after.max() <= 40 and (after[before == 40] == 40).all()


def test_exchanges_reduce_sequence_count_and_certify_more_partitions(spark):
    rng = random.Random(0)
    lengths = [min(int(rng.expovariate(1 / 40)) + 12, 128) for _ in range(1600)]
    pieces_df = make_pieces_df(spark, lengths)
    results = []
    for exchanges in (0, 1, 4):
        packing = pack_with_lower_bounds(
            pieces_df, max_tokens=128, partition_pieces=100, exchanges=exchanges
        )
        packed_pieces, certificates = (
            packing.pieces.collect(),
            packing.certificates.collect(),
        )
        loads = sequence_lengths(packed_pieces)
        assert (
            sorted(piece.doc_id for piece in packed_pieces) == list(range(1600))
            and max(loads) <= 128
        )
        for partition, sequence_count, lower_bound in certificates:
            partition_rows = [
                piece for piece in packed_pieces if piece.sequence_id % 16 == partition
            ]
            assert sequence_count == len(
                {piece.sequence_id for piece in partition_rows}
            )
            assert (
                sequence_count
                >= lower_bound
                == compute_lower_bound([piece.length for piece in partition_rows], 128)
            )
        results.append(
            (len(loads), sum(row.sequences > row.lower_bound for row in certificates))
        )
    (
        (baseline_count, baseline_gaps),
        (one_round_count, one_round_gaps),
        (final_count, final_gaps),
    ) = results
    assert (
        baseline_count > one_round_count > final_count
        and baseline_gaps > one_round_gaps > final_gaps
    )
    global_bound = sequence_count_lower_bound(pieces_df, max_tokens=128)
    assert (
        global_bound == compute_lower_bound(lengths, 128)
        and global_bound <= final_count < 1.02 * global_bound
    )


def test_tie_breaking_is_independent_of_input_partitioning(spark):
    pieces_df = with_conflicting_columns(
        make_pieces_df(spark, [3, 4, 5] * 30), "key", "lot", "row", "offset", "salt"
    )
    first, second = (
        pack_with_lower_bounds(
            pieces_df.repartition(n), max_tokens=11, partition_pieces=25
        ).pieces.collect()
        for n in (1, 5)
    )
    assert set(first) == set(second)
    assert sum(sequence_lengths(first)) == 360
    assert {(piece.key, piece.row, piece["odd.name"]) for piece in first} == {
        ("clash",) * 3
    }


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_do_not_skew_partitions(spark, doc_id):
    pieces_df = chunk_documents(make_df(spark, [(doc_id, "a b c")] * 3000))
    packed_pieces = pack_with_lower_bounds(
        pieces_df, partition_pieces=300
    ).pieces.collect()
    assert sum(sequence_lengths(packed_pieces)) == 3000 * 4
    assert (
        max(Counter(piece.sequence_id % 10 for piece in packed_pieces).values()) < 600
    )


def test_edge_case_texts_round_trip_through_packing(odd_docs, tokenizer):
    pieces_df = chunk_documents(with_conflicting_columns(odd_docs, "piece", "length"))
    packed_pieces = pack_with_lower_bounds(pieces_df).pieces.collect()
    restored_ids = defaultdict(list)
    for piece in sorted(packed_pieces, key=lambda piece: piece.piece):
        restored_ids[piece.doc_id] += unpacked(piece.token_ids)
    assert restored_ids == {
        i: [*encode_text(tokenizer, text), 2] for i, text in enumerate(EDGE_CASE_TEXTS)
    }
    assert max(sequence_lengths(packed_pieces)) == 1024


def test_splits_only_oversized_documents_with_remainder_first(spark):
    pieces_df = chunk_documents(
        make_df(spark, [(n, " a" * n) for n in (3, 4, 7, 9)]), max_tokens=4
    )
    lengths = defaultdict(list)
    for piece in sorted(pieces_df.collect()):
        lengths[piece.doc_id].append(piece.length)
    assert lengths == {3: [4], 4: [1, 4], 7: [4, 4], 9: [2, 4, 4]}


def test_handles_empty_input_and_rejects_invalid_lengths(spark, no_docs):
    pieces_df = chunk_documents(no_docs)
    assert [df.collect() for df in pack_with_lower_bounds(pieces_df)] == [[], []]
    assert sequence_count_lower_bound(pieces_df) == 0
    with pytest.raises(ValueError, match="3 pieces"):
        pack_with_lower_bounds(make_pieces_df(spark, [0, 1, None, 1024, 1025]))


def test_job_packs_every_token_once_with_near_optimal_sequence_count(
    spark, corpus, tokenizer
):
    packed_pieces = pack_best_fit(spark, corpus).collect()
    expected = []
    for doc in table(corpus, "documents"):
        token_ids = np.array([*encode_text(tokenizer, doc["text"]), 2], "<u4")
        for piece_index, end in enumerate(sorted(range(len(token_ids), 0, -1024))):
            start = max(end - 1024, 0)
            expected.append(
                (
                    doc["doc_id"],
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    assert sorted(piece[:5] for piece in packed_pieces) == sorted(expected)
    loads = sequence_lengths(packed_pieces)
    lengths = [piece.length for piece in packed_pieces]
    assert sorted(loads) == reference_best_fit(lengths, 1024)
    assert len(loads) < 1.005 * compute_lower_bound(lengths, 1024)
