import pickle
import random
import string
import zlib
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    by_id,
    make_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from valuesieve.llm import language
from valuesieve.llm.jobs import predict_languages
from valuesieve.llm.language import identify_languages, train_language_model
from valuesieve.llm.training import SampleLimit, collect_sample

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
# Synthetic languages. Languages in the same family differ by a single syllable.
SYLLABLES = {
    "da": "sk ov ild en ter øj",
    "nb": "sk ov ild en ter øy",
    "es": "ra mo que la do ción",
    "pt": "ra mo que la do ção",
    "xx": "ги ру да ло",
}


def texts(spark, start_id, docs_per_language, n_words):
    codes = list(SYLLABLES) * docs_per_language
    rows = [
        (i, generate_text(i, n_words, SYLLABLES[code]), code)
        for i, code in enumerate(codes, start_id)
    ]
    return make_df(spark, rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(texts(spark, 0, 30, 80))


def test_distinguishes_similar_languages_within_a_family(spark, model):
    predictions = identify_languages(texts(spark, 1000, 20, 30), model).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.lang_score <= 1 for row in predictions
    )
    families = {
        "da": "Germanic",
        "nb": "Germanic",
        "es": "Romance",
        "pt": "Romance",
        "xx": "xx",
    }
    assert {row.lang: row.lang_family for row in predictions} == families


def test_svm_minimises_squared_hinge_loss(monkeypatch):
    monkeypatch.setattr(language, "_MAX_EPOCHS", 1000)
    monkeypatch.setattr(language, "_TOLERANCE", 1e-4)
    examples = [
        language.gram_features(generate_text(i, 8, "ab ba").encode()) for i in range(20)
    ]
    labels = np.array([1, -1] * 10)
    dense = np.zeros((20, 1 << 16))
    for row, (indices, values) in zip(dense, examples, strict=True):
        row[indices] = values
    active_mask = dense.any(axis=0)
    signed_features = labels[:, None] * dense[:, active_mask]
    ref_weights = np.zeros(active_mask.sum())
    for _ in range(20_000):
        ref_weights -= 0.002 * (
            ref_weights
            - 20 * np.maximum(1 - signed_features @ ref_weights, 0) @ signed_features
        )

    def loss(weights):
        return (
            weights @ weights / 2
            + 10 * (np.maximum(1 - signed_features @ weights, 0) ** 2).sum()
        )

    assert loss(language.fit_svm(examples, labels)[active_mask]) == pytest.approx(
        loss(ref_weights), rel=1e-4
    )


@pytest.mark.parametrize("seed", range(20))
def test_one_vs_one_ranks_by_votes_then_margin_then_code(seed):
    rng = random.Random(seed)
    classes = [(code,) for code in "abcd"]
    margins = {pair: rng.choice([-2, -1, 0, 1, 2]) for pair in combinations(classes, 2)}
    svms = {
        pair: (np.array([5]), np.array([margin])) for pair, margin in margins.items()
    }
    margins |= {(b, a): -margin for (a, b), margin in margins.items()}
    class_margins = {
        label: [margins[label, other] for other in classes if other != label]
        for label in classes
    }
    best = max(
        classes,
        key=lambda label: (
            sum(margin > 0 for margin in class_margins[label]),
            min(class_margins[label]),
        ),
    )
    actual = language.OneVsOneClassifier(classes, svms).winner(
        (np.array([3, 5, 9]), np.ones(3))
    )
    assert actual == (best, min(class_margins[best]))


def test_model_stays_small_with_hundreds_of_unlisted_languages(spark):
    def generate_documents(seeds):
        for code in range(200):
            rng = random.Random(code)
            syllables = " ".join(
                "".join(rng.choices(string.ascii_lowercase, k=3)) for _ in "abcd"
            )
            yield from (
                (code, generate_text(seed, 30, syllables), f"x{code}") for seed in seeds
            )

    model = train_language_model(
        make_df(spark, generate_documents([1, 2]), LABELLED_SCHEMA)
    )
    assert len(pickle.dumps(model)) < 9 << 20
    predictions = identify_languages(
        make_df(spark, generate_documents([3]), LABELLED_SCHEMA), model
    ).collect()
    assert len({row.lang_family for row in predictions}) == 4
    assert sum(row.lang_pred == row.lang for row in predictions) > 0.98 * len(
        predictions
    )


def test_sample_covers_every_language_at_high_cardinality(spark):
    examples = make_df(
        spark, [("text", f"x{i}") for i in range(1800)], "text STRING, label STRING"
    )
    assert len(set(collect_sample(examples, SampleLimit())["label"])) == 1800


def test_chunked_feature_extraction_matches_unchunked(monkeypatch):
    expected = language.gram_features(generate_text(0, 300).encode())
    monkeypatch.setattr(language, "_BYTES_AT_ONCE", 100)
    assert np.array_equal(
        language.gram_features(generate_text(0, 300).encode()), expected
    )


def test_unknown_script_gets_low_confidence(spark, model):
    prediction = identify_languages(
        make_df(spark, [(1, "日本語のテキストです")]), model
    ).first()
    assert prediction.lang_pred in SYLLABLES
    assert prediction.lang_score < 0.6


def test_handles_edge_case_texts_duplicates_and_conflicting_columns(odd_docs, model):
    docs = with_conflicting_columns(odd_docs.union(odd_docs), "lang_pred", "label")
    predictions = by_id(identify_languages(docs, model).distinct())
    undetermined = {
        i: row.lang_score for i, row in predictions.items() if row.lang_pred == "und"
    }
    assert undetermined == dict.fromkeys([0, 1, 2, 5], 0.0)
    assert {row.label for row in predictions.values()} == {"clash"}


def test_trains_on_single_language_or_empty_input(odd_docs, no_docs):
    english_model = train_language_model(odd_docs)
    empty_model = train_language_model(no_docs)
    assert {
        row.lang_pred for row in identify_languages(odd_docs, english_model).collect()
    } == {"en", "und"}
    assert {
        row.lang_pred for row in identify_languages(odd_docs, empty_model).collect()
    } == {"und"}
    assert identify_languages(no_docs, english_model).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, corpus):
    predictions = by_id(predict_languages(spark, corpus))
    held_out = [
        d
        for d in table(corpus, "documents")
        if zlib.crc32(b"%d" % d["doc_id"]) % 3 == 1
    ]
    assert {i for i, row in predictions.items() if row.held_out} == {
        d["doc_id"] for d in held_out
    }
    assert sum(
        predictions[d["doc_id"]].lang_pred == d["lang"] for d in held_out
    ) > 0.98 * len(held_out)
