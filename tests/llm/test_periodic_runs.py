import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from valuesieve.llm import periodic_runs
from valuesieve.llm.periodic_runs import (
    RunCriteria,
    collapse_runs,
    scan_runs,
    most_repeated_run,
)

REPEATED_WORDS_STRATEGY = st.recursive(
    st.lists(st.sampled_from("abc"), min_size=1, max_size=5),
    lambda inner: st.builds(lambda a, n, b: a * n + b, inner, st.integers(1, 6), inner),
    max_leaves=5,
)


def reference_periodic_runs(words, min_words=6, min_repeats=4):
    """Find all maximal periodic runs by brute force, each with its smallest period."""
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_words, min_repeats * period):
                    period_by_span.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(
        ((*span, min_period) for span, min_period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_repeated_words(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def fibonacci_word(length):
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


@pytest.mark.parametrize("near_lags", [0, 3, 16])
@settings(max_examples=200, deadline=None)
@given(
    words=REPEATED_WORDS_STRATEGY,
    min_words=st.integers(0, 9),
    min_repeats=st.integers(3, 5),
)
def test_scan_runs_matches_brute_force(near_lags, words, min_words, min_repeats):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic_runs, "_NEAR_LAGS", near_lags)
        actual = sorted(scan_runs(words, RunCriteria(min_words, min_repeats)))
    assert actual == reference_periodic_runs(words, min_words, min_repeats)


def test_runs_are_ordered_by_end_position():
    ends = [run.start + run.length for run in scan_runs("aaaaaab" * 4 + "c" + "de" * 4)]
    assert ends == [6, 13, 20, 27, 28, 37]


def test_finds_triple_repeats_in_fibonacci_word():
    word = fibonacci_word(1500)
    assert (
        sorted(scan_runs(word, RunCriteria(3, 3)))
        == reference_periodic_runs(word, 3, 3)
        != []
    )


def test_scan_is_subquadratic_on_long_texts_with_small_vocabulary():
    start_time = time.process_time()
    half = "a" * 50_000
    assert list(scan_runs(f"{half}b{half}")) == [(0, 50_000, 1), (50_001, 50_000, 1)]
    assert list(scan_runs(fibonacci_word(100_000))) == []
    assert time.process_time() - start_time < 30


def test_collapse_runs_matches_brute_force_for_varied_periods(spark):
    rng, texts = random.Random(0), []
    for seed in range(150):
        words = []
        for _ in range(rng.randint(0, 4)):
            pattern = generate_text(
                rng.random(), rng.choice([1, 1, 2, 3, 7, 17, 70]), "ka lo"
            ).split()
            words += (pattern * 9)[: int(len(pattern) * rng.uniform(3, 8))]
            words += generate_text(seed, rng.choice([0, 0, 5])).split()
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        )
    actual = by_id(collapse_runs(make_df(spark, list(enumerate(texts)))))
    for doc_id, words in enumerate(map(str.split, texts)):
        row = actual[doc_id]
        expected_runs = reference_periodic_runs(words)
        assert list(map(tuple, row.runs)) == expected_runs
        assert row.text.split() == remove_repeated_words(words, expected_runs)
        assert (row.n_words, row.n_dropped) == (
            len(words),
            len(words) - len(row.text.split()),
        )


def test_runs_do_not_cross_document_boundaries(spark):
    docs = make_df(
        spark, [(i, "a a a a a") for i in range(4)] + [(4, "a a a a a a")] * 2
    ).coalesce(1)
    actual = sorted(
        (row.doc_id, *map(tuple, row.runs)) for row in collapse_runs(docs).collect()
    )
    assert actual == [(0,), (1,), (2,), (3,), (4, (0, 6, 1)), (4, (0, 6, 1))]


def test_collapse_runs_preserves_surrounding_whitespace_and_is_case_sensitive(spark):
    docs = make_df(
        spark, [(1, " Ha\tha ha\nha ha ha ha\n\nend "), (None, "no no no No no no no")]
    )
    actual = by_id(collapse_runs(docs))
    assert actual[1].text == " Ha\tha\n\nend "
    assert actual[None].runs == []


def test_most_repeated_run_ranks_by_repeat_count_then_position(spark):
    texts = ["a b " * 6 + "c " * 6, "a b c " * 6 + "a . " + "d e " * 6 + "d", "none"]
    collapsed = collapse_runs(make_df(spark, list(enumerate(texts))))
    actual = dict(collapsed.select("doc_id", most_repeated_run(col("runs"))).collect())
    assert actual == {0: (0, 12, 2), 1: (20, 13, 2), 2: None}


def test_handles_edge_case_texts_duplicates_and_conflicting_columns(odd_docs):
    docs = with_conflicting_columns(
        odd_docs.union(odd_docs), "runs", "n_words", "start"
    )
    rows = collapse_runs(docs).collect()
    expected = dict(enumerate(EDGE_CASE_TEXTS)) | {8: "again "}
    assert len(rows) == 2 * len(expected)
    for row in rows:
        assert (row.text, row.start) == (expected[row.doc_id], "clash")
        assert row.runs == [(0, 30_000, 1)] * (row.doc_id == 8)
        assert row.n_words == len((EDGE_CASE_TEXTS[row.doc_id] or "").encode().split())


def test_handles_empty_input_and_rejects_low_min_repeats(no_docs):
    assert collapse_runs(no_docs).collect() == []
    with pytest.raises(ValueError, match="min_repeats"):
        RunCriteria(min_repeats=2)
