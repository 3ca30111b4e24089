import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    make_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from valuesieve.llm import simhash
from valuesieve.llm.jobs import group_near_duplicates
from valuesieve.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    cluster_by_simhash,
)


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_components(fingerprints):
    labels = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2 and labels[a] != labels[
            b
        ]:
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                i: min_label if label == max_label else label
                for i, label in labels.items()
            }
    return labels


def make_fingerprints_df(spark, fingerprints):
    signed_rows = [
        (i, value - (value >> 63 << 64)) for i, value in enumerate(fingerprints)
    ]
    return make_df(spark, signed_rows, "node INT, fingerprint BIGINT")


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 4), (1, 4), (2, 4), (2, 8), (2, 16), (2, 32), (3, 8)]
)
def test_hamming_pairs_match_brute_force(spark, distance, segments):
    rng, fingerprints = random.Random(0), [0, 2**64 - 1, 0x0123456789ABCDEF]
    while len(set(fingerprints)) < 300:
        fingerprints.append(rng.choice(fingerprints) ^ 1 << rng.randrange(64))
    fingerprints = sorted(set(fingerprints))
    result_df = find_hamming_pairs(
        make_fingerprints_df(spark, fingerprints), distance, segments
    )
    all_pairs = combinations(range(len(fingerprints)), 2)
    expected = [
        (a, b)
        for a, b in all_pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_fingerprints_in_one_grid_cell_avoid_all_pairs_comparison(spark):
    rng = random.Random(0)
    # Each of these hex digits has two bits set.
    fingerprints = {int("".join(rng.choices("3569ac", k=16)), 16) for _ in range(4000)}
    candidates_df = simhash.find_candidate_pairs(
        make_fingerprints_df(spark, fingerprints), max_distance=2, segments=16
    )
    assert candidates_df.filter("node < neighbour").count() < len(fingerprints)


@pytest.mark.parametrize("count", [50_000, 200_000])
def test_random_collision_rate_is_close_to_estimate(spark, count):
    fingerprints_df = spark.range(count).selectExpr(
        "id AS node", "xxhash64(id) AS fingerprint"
    )
    collision_count = (
        simhash.find_candidate_pairs(fingerprints_df, 2, segments=4)
        .filter("node <> neighbour")
        .count()
    )
    probe_count = count * 9 * 3
    assert (
        0.5
        < collision_count
        / probe_count
        / simhash.estimate_random_collisions(count, 2, 4)
        < 1.1
    )


def test_segment_count_grows_with_corpus_size():
    counts = [0, 10**8, 10**10, 5 * 10**10]
    assert [simhash.choose_segment_count(count, 2) for count in counts] == [4, 4, 8, 16]


def test_clustering_matches_reference_on_edge_case_texts(odd_docs):
    actual = by_id(
        cluster_by_simhash(
            with_conflicting_columns(odd_docs, "fingerprint", "node", "cell")
        )
    )
    fingerprints = dict(enumerate(map(plain_simhash, EDGE_CASE_TEXTS)))
    assert {i: row.fingerprint % 2**64 for i, row in actual.items()} == fingerprints
    assert {i: row.component_id for i, row in actual.items()} == reference_components(
        fingerprints
    )
    assert actual[2].component_id == 0


def test_deduplication_keeps_one_doc_id_per_cluster(spark):
    text = generate_text(1, 3000)
    rows = [
        (5, text),
        (3, text.upper()),
        (9, f"{text} more"),
        (7, "own"),
        (7, "own"),
        (None, "x"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows), "component_id")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [3, 7, 7]


def test_clustering_handles_empty_input(no_docs):
    assert cluster_by_simhash(no_docs).collect() == []


def test_near_duplicate_job_matches_brute_force(spark, corpus):
    fingerprints = {
        doc["doc_id"]: plain_simhash(doc["text"]) for doc in table(corpus, "documents")
    }
    expected = {
        (i, f"{fingerprints[i]:016x}", label)
        for i, label in reference_components(fingerprints).items()
    }
    assert set(map(tuple, group_near_duplicates(spark, corpus).collect())) == expected
