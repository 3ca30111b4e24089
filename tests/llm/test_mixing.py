import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from valuesieve.llm import mixing
from valuesieve.llm.jobs import (
    MIXTURE_DIMENSIONS,
    mix_sources,
    build_document_mixture,
    read_corpus_table,
)
from valuesieve.llm.mixing import (
    allocate_budget,
    sample_mixture,
    fit_mixture,
    rake,
    compute_temperature_targets,
)
from valuesieve.llm.topics import build_document_profiles

TOKEN_COUNT_SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_tokens BIGINT"


def sum_tokens_by(rows, column, weight_fn):
    totals = Counter()
    for row in rows:
        totals[row[column]] += row.n_tokens * weight_fn(row)
    return totals


def test_raking_matches_both_marginals_and_preserves_odds_ratio():
    tokens = np.array([400.0, 300, 200, 100])
    category_ids = [np.array([0, 0, 1, 1]), np.array([0, 1] * 2)]
    rates = rake(tokens, category_ids, [np.array([50.0, 50]), np.array([30.0, 70])])
    sampled_tokens = (tokens * rates).reshape(2, 2)
    assert [*sampled_tokens.sum(axis=1), *sampled_tokens.sum(axis=0)] == pytest.approx(
        [50, 50, 30, 70]
    )
    assert rates[0] * rates[3] == pytest.approx(rates[1] * rates[2])


def test_raking_satisfies_last_dimension_when_targets_conflict():
    category_ids = np.array([0, 1])
    targets = [np.array([10.0, 40]), np.array([40.0, 10])]
    rates = rake(np.array([100.0, 100]), [category_ids, category_ids], targets)
    assert rates == pytest.approx([0.4, 0.1])


def test_allocate_budget_redistributes_small_category_shortfall():
    allocations = allocate_budget(
        np.array([1.0, 1, 2]), np.array([10.0, 500, 500]), 100
    )
    assert allocations.tolist() == [10, 30, 60]


def test_sampled_tokens_match_target_proportions(spark):
    rng = random.Random(0)
    cells = [(rng.choice("aaaabc"), rng.choice("xxy")) for _ in range(30_000)]
    rows = [(i, *cell, rng.randint(1, 99)) for i, cell in enumerate(cells)]
    docs = make_df(spark, rows, TOKEN_COUNT_SCHEMA)
    targets = {"source": {"a": 2, "b": 1, "c": 1}, "lang": {"x": 1, "y": 1}}
    mixture = fit_mixture(docs, targets, token_share=0.3)
    sampled = sample_mixture(docs, mixture).collect()
    budget = 0.3 * sum(row[3] for row in rows)
    for column, weights in targets.items():
        expected = {
            value: budget * weight / sum(weights.values())
            for value, weight in weights.items()
        }
        assert sum_tokens_by(
            sampled, column, lambda row: row.probability
        ) == pytest.approx(expected)
        selected = sum_tokens_by(sampled, column, lambda row: row.selected)
        assert selected == pytest.approx(expected, rel=0.06)
    assert all(
        row.expected == pytest.approx(row.target) for row in mixture.report.collect()
    )
    assert set(sampled) == set(sample_mixture(docs.repartition(5), mixture).collect())


def test_handles_nulls_unlisted_categories_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, "a", "x", 50),
        (1, "a", "x", 50),
        (None, None, "x", 60),
        (2, "rare", "x", 40),
    ]
    rows += [(3, "a", None, 200), (4, "a", "x", None), (5, "a", "x", -7)]
    docs = with_conflicting_columns(
        make_df(spark, rows, TOKEN_COUNT_SCHEMA), "cell", "probability", "size"
    )
    targets = {"lang": {"x": 1, "absent": 1}, "source": {"a": 3, None: 1}}
    sampled = sample_mixture(
        docs, fit_mixture(docs, targets, token_share=0.25)
    ).collect()
    expected = {1: 0.75, None: 0.25, 2: 0.25, 3: 0, 4: 0.75, 5: 0.75}
    assert {row.doc_id: row.probability for row in sampled} == pytest.approx(expected)
    assert [row.cell for row in sampled] == ["clash"] * len(rows)


def test_temperature_targets_cover_every_category(spark):
    rows = [(1, "a", "x", 100), (2, "b", "x", 16), (3, "c", "x", 5), (4, None, "x", 4)]
    targets = compute_temperature_targets(
        make_df(spark, rows, TOKEN_COUNT_SCHEMA), ["source"], exponent=0.5
    )
    expected = {"a": 10, "b": 4, "c": 5**0.5, None: 2}
    assert dict(targets["source"].collect()) == pytest.approx(expected)


def test_many_small_sources_are_upweighted_equally(spark):
    rows = [(0, "hot", "x", 999), *((i, f"s{i}", "x", 2) for i in range(1, 1000))]
    docs = make_df(spark, rows, TOKEN_COUNT_SCHEMA)
    sampled = by_id(
        sample_mixture(
            docs, fit_mixture(docs, compute_temperature_targets(docs, ["source"]))
        )
    )
    scale = 3 * 999 / 2 / (999**0.7 + 999 * 2**0.7)
    expected = {i: scale * size**0.7 / size for i, _, _, size in rows}
    assert {i: row.probability for i, row in sampled.items()} == pytest.approx(expected)


def test_targets_support_millions_of_category_combinations(spark):
    docs = make_df(
        spark, [(i, str(i), str(i), 10) for i in range(2100)], TOKEN_COUNT_SCHEMA
    )
    uniform = {str(i): 1 for i in range(2100)}
    sampled = sample_mixture(
        docs, fit_mixture(docs, {"source": uniform, "lang": uniform})
    ).collect()
    assert [row.probability for row in sampled] == pytest.approx([0.5] * 2100)


def test_distributed_fit_matches_in_memory_fit(spark, monkeypatch):
    sizes = {"a": 900, "": 500, None: 300, "unnamed": 200, "barred": 50}
    cells = [
        (source, lang, size) for source, size in sizes.items() for lang in ("x", None)
    ]
    rows = [
        (i, *cell)
        for i, cell in enumerate([*cells, ("a", "x", 30), ("scarce", "x", 2)])
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, TOKEN_COUNT_SCHEMA),
        "key_0",
        "lot",
        "row",
        "salt",
        "weight",
    )
    source_weights = {"a": 1, "": 1, None: 1, "scarce": 1, "barred": 0, "absent": 1}
    targets = {"lang": {"x": 1, None: 1}, "source": source_weights}

    def fit_and_sample():
        mixture = fit_mixture(docs, targets)
        sampled = by_id(sample_mixture(docs, mixture))
        report = {
            (row.dimension, row.category): row.expected
            for row in mixture.report.collect()
        }
        return {i: row.probability for i, row in sampled.items()} | report

    in_memory = fit_and_sample()
    assert in_memory["source", "scarce"] == pytest.approx(2)
    monkeypatch.setattr(mixing, "IN_MEMORY_ROWS", 0)
    monkeypatch.delattr(mixing, "rake")
    assert fit_and_sample() == pytest.approx(in_memory)


def test_topics_cluster_documents_by_vocabulary(spark):
    vocabularies = ["river boat fish", "stock price bank"]
    rows = [
        (i, generate_text(i, 200, vocabularies[i % 2]), "en", "web", 0)
        for i in range(60)
    ]
    profiles = by_id(
        build_document_profiles(make_df(spark, rows, DOCUMENT_SCHEMA), topics=2)
    )
    assert len({(i % 2, row.topic) for i, row in profiles.items()}) == 2
    assert profiles[0].topic != profiles[1].topic


def test_handles_edge_case_texts_and_empty_input(odd_docs, no_docs):
    actual = by_id(
        build_document_mixture(
            with_conflicting_columns(odd_docs, "topic", "n_tokens", "sketch")
        )
    )
    token_counts = [len((text or "").encode().split()) for text in EDGE_CASE_TEXTS]
    assert {i: row.n_tokens for i, row in actual.items()} == dict(
        enumerate(token_counts)
    )
    assert all(0 <= row.probability <= 1 for row in actual.values())
    assert build_document_mixture(no_docs).collect() == []


def test_features_are_mean_centred_per_language_at_high_cardinality(spark):
    rows = [
        (i, generate_text(i, 30), f"l{i}" if i else None, "web", 0) for i in range(1800)
    ]
    assert {
        row.topic
        for row in build_document_profiles(
            make_df(spark, rows, DOCUMENT_SCHEMA)
        ).collect()
    } == {0}


def reference_mixture(rows):
    """Compute targets by bisection and per-cell sampling probabilities by pure-Python raking."""
    sizes, low, high = Counter(), 0.0, 1e6
    for row in rows:
        sizes[tuple(row[column] for column in MIXTURE_DIMENSIONS)] += row.n_tokens
    for _ in range(100):
        scale = (low + high) / 2
        allocations = {
            cell: min(size, scale * size**0.7) for cell, size in sizes.items()
        }
        low, high = (
            (scale, high)
            if sum(allocations.values()) < sizes.total() / 2
            else (low, scale)
        )

    def compute_marginal(tokens, axis):
        return sum((Counter({cell[axis]: tokens[cell]}) for cell in sizes), Counter())

    targets = [compute_marginal(allocations, axis) for axis in range(3)]
    weights = dict.fromkeys(sizes, 1.0)
    for axis in [0, 1, 2] * 40:
        marginal = compute_marginal(
            {cell: sizes[cell] * min(weights[cell], 1) for cell in sizes}, axis
        )
        for cell in sizes:
            weights[cell] *= targets[axis][cell[axis]] / marginal[cell[axis]]
    return targets, {cell: min(weight, 1) for cell, weight in weights.items()}


def assert_matches_reference_mixture(rows):
    targets, probabilities = reference_mixture(rows)
    for column, expected in zip(MIXTURE_DIMENSIONS, targets, strict=True):
        assert sum_tokens_by(
            rows, column, lambda row: row.probability
        ) == pytest.approx(expected)
    actual = {
        tuple(row[column] for column in MIXTURE_DIMENSIONS): row.probability
        for row in rows
    }
    assert actual == pytest.approx(probabilities, rel=0.01)
    assert rows[0].target_gap < 1e-6


def test_job_reduces_imbalance_in_every_dimension(spark, corpus):
    rows = mix_sources(spark, corpus).collect()
    assert_matches_reference_mixture(rows)
    for column in MIXTURE_DIMENSIONS:
        before = sum_tokens_by(rows, column, lambda row: 0.5).values()
        after = sum_tokens_by(rows, column, lambda row: row.probability).values()
        assert min(before) < min(after) < max(after) < max(before)


def test_monolingual_sources_meet_all_targets(spark, corpus):
    source = when(col("lang") == "en", col("source")).otherwise(col("lang"))
    docs = read_corpus_table(spark, corpus, "documents").withColumn("source", source)
    assert_matches_reference_mixture(build_document_mixture(docs).collect())


def test_conflicting_targets_report_and_log_gap(spark, caplog):
    docs = make_df(spark, [(1, "a", "x", 100), (2, "b", "y", 100)], TOKEN_COUNT_SCHEMA)
    mixture = fit_mixture(docs, {"source": {"a": 1, "b": 4}, "lang": {"x": 4, "y": 1}})
    assert mixture.gap == pytest.approx(0.6)
    assert "misses its targets by 60.0%" in caplog.text
