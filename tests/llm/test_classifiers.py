from itertools import combinations
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpora import (
    by_id,
    make_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from valuesieve.llm import frames, toxicity
from valuesieve.llm.jobs import rate_quality, rate_toxicity
from valuesieve.llm.quality import (
    FactorisationMachine,
    score_quality,
    train_quality_model,
)
from valuesieve.llm.toxicity import (
    calibrate_thresholds,
    fit_network,
    score_toxicity,
    train_toxicity_model,
)


def make_text_with_phrase(seed, phrase, context_words=30):
    return f"{generate_text(seed, context_words)} {phrase} {generate_text(-seed - 1, context_words)}".encode()


def holdout_positive_rates(scored_df, data_dir, label_col, row_filter=lambda row: True):
    """Return the false positive rate and true positive rate on held-out documents."""
    predictions = by_id(scored_df)
    labels = table(data_dir, "labels")
    assert len(predictions) == len(table(data_dir, "documents"))
    pairs = [
        (row[label_col], predictions[row["doc_id"]])
        for row in labels
        if row_filter(row)
    ]
    return [
        np.mean([r.predicted for label, r in pairs if r.held_out and label == v])
        for v in (0, 1)
    ]


def test_detects_toxic_word_anywhere_in_long_text():
    # "zonk" is a placeholder for a toxic word.
    texts = [make_text_with_phrase(i, "zonk" * (i % 2)) for i in range(200)]
    model = fit_network(texts, [i % 2 for i in range(200)])
    clean_text = generate_text(999, 40_000).encode()
    clean_score, *toxic_scores = model.score(
        [clean_text, clean_text + b" ZONK!", b"zonk " + clean_text, b"zonk"]
    )
    assert clean_score < 0.3
    assert min(toxic_scores) > 0.7


def test_wider_filters_learn_word_order():
    texts = [
        make_text_with_phrase(i, ["zonk you", "you zonk", ""][i % 3], 5)
        for i in range(1500)
    ]
    model = fit_network(texts, [int(i % 3 == 1) for i in range(1500)])
    clean_score, toxic_score = model.score(
        [make_text_with_phrase(9999, phrase, 5) for phrase in ("zonk you", "you zonk")]
    )
    assert clean_score < 0.5 < toxic_score


def test_calibrates_threshold_per_language(spark):
    rows = [("en", 0.6, 0), ("en", 0.8, 1), ("de", 0.1, 0), ("de", 0.3, 1)] * 10
    rows += [("fr", 0.9, 1), (None, 0.05, 0), ("en", 0.99, None), ("en", None, 1)]
    scored_df = with_conflicting_columns(
        make_df(spark, rows, "lang STRING, toxicity DOUBLE, toxic INT"), "flagged"
    )
    thresholds = calibrate_thresholds(scored_df)
    by_language = dict(thresholds.by_language.collect())
    assert by_language == pytest.approx({"en": 0.7, "de": 0.2}, abs=0.002)
    assert thresholds.default == pytest.approx(0.2, abs=0.002)
    predictions = (
        thresholds.flag(scored_df).dropna(subset=["toxicity", "toxic"]).collect()
    )
    assert all(row.flagged == row.toxic for row in predictions)
    assert calibrate_thresholds(scored_df.limit(0)).default == 0.5


@pytest.mark.parametrize("broadcast_values", [0, 10**5])
def test_handles_many_languages_and_flags_scores_at_threshold(
    spark, monkeypatch, broadcast_values
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", broadcast_values)
    expected = {f"l{i}": (i % 7 + 1) / 8 for i in range(1800)}
    rows = [
        (lang, threshold - 0.0005 * (1 - label), label)
        for lang, threshold in expected.items()
        for label in (0, 1)
    ]
    scored_df = make_df(spark, rows, "lang STRING, toxicity DOUBLE, toxic INT")
    predictions = (
        calibrate_thresholds(scored_df, min_examples=1).flag(scored_df).collect()
    )
    assert {row.lang: row.threshold for row in predictions} == expected
    assert len(predictions) == len(rows) and all(
        row.flagged == row.toxic for row in predictions
    )


def test_backpropagation_matches_finite_differences(monkeypatch):
    class GradientRecorder:
        """Optimizer stub that accumulates gradients without updating the weights."""

        def __init__(self, weights, rate, damping=None):
            self.weights = weights
            self.gradient = np.zeros(weights.shape)
            recorders.append(self)

        def step(self, gradient):
            self.gradient += gradient

        def step_rows(self, rows, gradients):
            np.add.at(self.gradient, rows, gradients)

    def estimate_derivative(weights, direction, epsilon=1e-6):
        original_weights, losses = weights.copy(), []
        for sign in (1, -1):
            weights[...] = original_weights + sign * epsilon * direction
            losses.append(-np.log(model.score([text])[0]))
        weights[...] = original_weights
        return (losses[0] - losses[1]) / (2 * epsilon)

    rng = np.random.default_rng(0)
    text = generate_text(0, 40).encode()
    recorders = []
    model = toxicity.ToxicityModel(rng)
    for name in ("filters", "filter_bias", "output", "output_bias"):
        setattr(model, name, getattr(model, name).astype(np.float64))
    model.embeddings = rng.normal(0, 0.5, model.embeddings.shape)
    model.embeddings[0] = 0
    monkeypatch.setattr(
        toxicity._ClassFrequencyRatios,
        "of",
        lambda _, rows, **__: model.embeddings[rows, 0],
    )
    monkeypatch.setattr(toxicity, "ToxicityModel", lambda _: model)
    monkeypatch.setattr(toxicity, "Adagrad", GradientRecorder)
    single_step_config = {"_DROPOUT": 0, "_BATCH": 1, "_EPOCHS": 1, "_MIN_STEPS": 1}
    for name, value in single_step_config.items():
        monkeypatch.setattr(toxicity, name, value)

    fit_network([text], [1])
    assert len(recorders) == 5
    for recorder in recorders:
        is_trainable = model.mask if recorder.weights is model.filters else True
        direction = rng.normal(size=recorder.weights.shape) * is_trainable
        expected = estimate_derivative(recorder.weights, direction)
        assert abs(expected) > 1e-3
        assert (recorder.gradient * direction).sum() == pytest.approx(
            expected, rel=1e-5
        )


def test_network_matches_reference_convolution_with_max_pooling(monkeypatch):
    monkeypatch.setattr(toxicity, "_WORDS_AT_ONCE", 7)
    rng = np.random.default_rng(0)
    text = generate_text(0, 40).encode()
    model = toxicity.ToxicityModel(rng)
    model.embeddings[1:] = rng.normal(size=model.embeddings[1:].shape)
    word_vectors = [
        model.embeddings[rows].sum(axis=0)
        for rows in toxicity._embedding_indices([text])[0]
    ]
    logit = model.output_bias[0]
    for filter_index, width in enumerate(np.repeat(toxicity.FILTER_WIDTHS, 8)):
        kernel = model.filters[filter_index].reshape(-1, len(word_vectors[0]))
        responses = [
            sum(kernel[i] @ word_vectors[start + i] for i in range(width))
            for start in range(41)
        ]
        logit += model.output[filter_index] * max(
            max(responses) + model.filter_bias[filter_index], 0
        )
    (score,) = model.score([text])
    assert np.log(score / (1 - score)) == pytest.approx(logit, rel=1e-4)


def test_factorisation_machine_logit_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(20, 4, rng)
    model.factors, model.weights = rng.normal(size=(20, 4)), rng.normal(size=20)
    indices = np.array([1, 5, 6, 19])
    values = rng.normal(size=4)
    scaled_factors = values[:, None] * model.factors[indices]
    expected = values @ model.weights[indices] + sum(
        a @ b for a, b in combinations(scaled_factors, 2)
    )
    assert model.logit((indices, values)) == pytest.approx(expected)


def test_quality_model_learns_word_metadata_interaction(spark):
    cases = [
        ("code", "def return", 1),
        ("code", "once upon", 0),
        (None, "def return", 0),
    ]
    cases.append((None, "once upon", 1))
    rows = [
        (i, kind, f"{text} n{i:03d}", label)
        for i, (kind, text, label) in enumerate(cases * 150)
    ]
    docs = make_df(spark, rows, "doc_id BIGINT, kind STRING, text STRING, quality INT")
    model = train_quality_model(docs.filter("doc_id >= 100"), metadata=["kind"])
    predictions = score_quality(docs.filter("doc_id < 100"), model).collect()
    assert all((row.quality_score > 0.5) == row.quality for row in predictions)


@pytest.mark.parametrize(
    ("train", "score", "column"),
    [
        (train_toxicity_model, score_toxicity, "toxicity"),
        (train_quality_model, score_quality, "quality_score"),
    ],
)
def test_handles_edge_case_rows_and_empty_input(
    odd_docs, no_docs, train, score, column
):
    label_expr = when(col("doc_id") < 7, col("doc_id") % 3)
    docs = with_conflicting_columns(
        odd_docs.union(odd_docs), column, "label", "share"
    ).withColumn("mark", label_expr)
    for train_df in (docs, docs.filter("mark = 1"), docs.limit(0)):
        model = train(train_df, label="mark")
        predictions = by_id(score(docs, model).distinct())
        assert all(0 <= row[column] <= 1 for row in predictions.values())
        assert predictions[0][column] == predictions[1][column]
    assert score(no_docs, model).collect() == []


def test_toxicity_on_held_out_documents(spark, large_corpus):
    # Low-quality documents keep their toxic label even when no abusive words remain in the text.
    scored_df = rate_toxicity(spark, large_corpus)
    fpr, tpr = holdout_positive_rates(
        scored_df, large_corpus, "toxic", itemgetter("quality")
    )
    assert fpr < 0.01
    assert tpr > 0.9
    fpr, tpr = holdout_positive_rates(scored_df, large_corpus, "toxic")
    assert fpr < 0.01 and tpr > 0.87
    calibrated_df = scored_df.withColumn("predicted", col("flagged"))
    calibrated_fpr, calibrated_tpr = holdout_positive_rates(
        calibrated_df, large_corpus, "toxic"
    )
    assert calibrated_fpr < 0.015 and calibrated_tpr > tpr - 0.02


def test_quality_on_held_out_documents(spark, large_corpus):
    scored_df = rate_quality(spark, large_corpus)
    fpr, tpr = holdout_positive_rates(scored_df, large_corpus, "quality")
    assert fpr < 0.05
    assert tpr > 0.99
