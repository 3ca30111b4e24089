import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    make_df,
    get_executed_plan,
    generate_text,
    table,
    with_conflicting_columns,
)
from valuesieve.llm import passages
from valuesieve.llm.jobs import deduplicate_passages
from valuesieve.llm.passages import remove_repeated_passages


def brute_force_deduplicate(rows, window):
    """Map each document ID to its original word count and the words left after deduplication."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id] = len(words), [
            w for i, w in enumerate(words) if i not in removed
        ]
    return results


def assert_matches_brute_force(spark, rows, window=20, **options):
    actual = by_id(
        remove_repeated_passages(make_df(spark, rows), window=window, **options)
    )
    expected = brute_force_deduplicate(rows, window)
    assert {
        i: (r.n_words, (r.text or "").encode().split()) for i, r in actual.items()
    } == expected
    for doc_id, (n_words, retained_words) in expected.items():
        total_span_length = sum(
            span.end - span.start for span in actual[doc_id].removed_spans
        )
        assert (
            actual[doc_id].n_removed
            == n_words - len(retained_words)
            == total_span_length
        )


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(1, 900), (4, 500), (7, 3000), (7, 1 << 20)]
)
def test_overlapping_passages_from_small_vocabulary_match_brute_force(
    spark, window, shard_bytes
):
    rng = random.Random(window)
    ids = rng.sample(range(-500, 500), 80)
    rows = [(i, " ".join(rng.choices("abc", k=rng.randint(0, 60)))) for i in ids]
    assert_matches_brute_force(spark, rows, window, shard_bytes=shard_bytes)


def test_handles_near_duplicates_with_hot_anchors_and_multiple_automata(
    spark, monkeypatch
):
    monkeypatch.setattr(passages, "_CROWDED_WINDOWS", 200)
    monkeypatch.setattr(passages, "_AUTOMATON_BYTES", 700)
    rng, rows = random.Random(1), []
    for doc_id in range(60):
        words = generate_text(1, 500).split()[rng.randrange(50) :]
        words[rng.randrange(len(words))] = f"edit{doc_id % 7}"
        rows.append((doc_id, " ".join(words)))
    assert_matches_brute_force(spark, rows, shard_bytes=15_000)


@pytest.mark.parametrize("crowded_windows", [0, 30, 10**6])
def test_common_windows_are_linked_across_shard_blocks(
    spark, monkeypatch, crowded_windows
):
    monkeypatch.setattr(passages, "_CROWDED_WINDOWS", crowded_windows)
    monkeypatch.setattr(passages, "_SHARDS_PER_BLOCK", 3)
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices("abc", k=40))) for i in rng.sample(range(500), 80)]
    assert_matches_brute_force(spark, rows, window=7, shard_bytes=600)


def test_duplicate_rows_do_not_skew_shards(spark, as_on_a_cluster):
    docs = make_df(spark, [(5, "a b c d")] * 3000 + [(None, "a b c d e")] * 1000)
    deduplicated = remove_repeated_passages(docs, window=3, shard_bytes=8000)
    actual = deduplicated.withColumn("task", spark_partition_id()).collect()
    assert Counter(row.text for row in actual) == {"a b c d": 1, "e": 1, "": 3998}
    assert max(Counter(row.task for row in actual).values()) < 1500


def test_handles_duplicated_edge_case_texts(spark):
    long_words = " ".join(letter * 70_000 for letter in "abcdefghijklmnopqrstuv")
    texts = [*EDGE_CASE_TEXTS, long_words] * 2 + [long_words.replace("kk ", "kK ")]
    assert_matches_brute_force(spark, list(enumerate(texts)), shard_bytes=1 << 20)


def test_ignores_matches_that_cross_document_boundaries(spark):
    rows = [(1, "a b c d"), (2, "a b c d"), (3, "x a b"), (4, "c d y")]
    assert_matches_brute_force(spark, rows, window=4)


def test_removed_spans_do_not_cross_document_boundaries(spark):
    assert_matches_brute_force(
        spark, [(1, "a b"), (2, "c d"), (3, "a b"), (4, "c d")], window=1
    )


def test_preserves_whitespace_and_texts_without_duplicates(spark):
    rows = [(1, " a  b\tc "), (2, "x\ny a b c\n\nz"), (3, "a b c rest"), (4, None)]
    actual = by_id(remove_repeated_passages(make_df(spark, rows), window=3))
    assert [actual[i].text for i in (1, 2, 3, 4)] == [
        " a  b\tc ",
        "x\ny\n\nz",
        "rest",
        None,
    ]
    assert [tuple(span) for span in actual[2].removed_spans] == [(2, 5)]


def test_handles_duplicates_null_ids_and_conflicting_columns(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c d")]
    docs = with_conflicting_columns(make_df(spark, rows), "shard", "others", "n_words")
    actual = remove_repeated_passages(docs, window=3).collect()
    assert {(row.doc_id, row.text) for row in actual} == {
        (1, "a b c"),
        (1, ""),
        (None, "d"),
    }
    assert {(row.shard, row.others, row["odd.name"]) for row in actual} == {
        ("clash",) * 3
    }
    assert sorted(row.n_words for row in actual) == [3, 3, 4]


def test_cross_block_linking_scans_input_once(spark, corpus, monkeypatch):
    monkeypatch.setattr(passages, "_SHARDS_PER_BLOCK", 2)
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    assert (
        get_executed_plan(remove_repeated_passages(docs, shard_bytes=300_000)).count(
            "FileScan"
        )
        == 1
    )


def test_handles_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []


def test_job_matches_brute_force_and_scans_input_once(spark, corpus):
    result = deduplicate_passages(spark, corpus)
    expected = brute_force_deduplicate(
        [(d["doc_id"], d["text"]) for d in table(corpus, "documents")], 20
    )
    assert {i: tuple(row)[1:4] for i, row in by_id(result).items()} == {
        i: (
            n_words,
            n_words - len(retained_words),
            hashlib.sha256(b" ".join(retained_words)).hexdigest(),
        )
        for i, (n_words, retained_words) in expected.items()
    }
    assert get_executed_plan(result).count("FileScan") == 1
