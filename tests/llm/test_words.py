import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import make_df
from valuesieve.llm.training import (
    Adagrad,
    SampleLimit,
    collect_sample,
    with_sampled_labels,
)
from valuesieve.llm.words import (
    TokenizedTexts,
    normalise_text,
    hash_ngrams,
    find_word_offsets,
)

texts = st.lists(st.text("ab\x00é \t\n\x1c", max_size=60).map(str.encode), max_size=6)


@given(texts)
def test_tokens_match_split_and_have_no_hash_collisions(texts):
    tokens = TokenizedTexts.of(texts)
    expected = [word for text in texts for word in text.split()]
    assert tokens.data.split(b" ")[:-1] == expected
    assert tokens.counts().tolist() == [len(text.split()) for text in texts]
    hashes = tokens.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )
    assert [
        text[start:end] for text in texts for start, end in find_word_offsets(text)
    ] == expected


def test_hash_covers_middle_of_long_words_unless_limited_to_prefix():
    tokens = TokenizedTexts.of(
        [b"a" * 10 + middle + b"a" * 10 for middle in (b"x", b"y")]
    )
    assert len(set(tokens.hashes())) == 2
    assert len(set(tokens.hashes(prefix_bytes=6))) == 1


def test_ngram_hashes_depend_on_word_order():
    ngram_hashes = hash_ngrams(TokenizedTexts.of([b"a b a b"]).hashes(), 2)
    assert ngram_hashes[0] == ngram_hashes[2] != ngram_hashes[1]


def test_normalise_text_lowercases_and_removes_punctuation():
    assert normalise_text("«ÉCOLE», Rue!".encode()).split() == [
        "école".encode(),
        b"rue",
    ]


def test_adagrad_sums_gradients_for_duplicate_row_indices():
    weights = np.zeros(3)
    Adagrad(weights, 1.0, damping=16.0).step_rows(
        np.array([2, 0, 2]), np.array([1.0, 0.0, 2.0])
    )
    assert weights.tolist() == [0, 0, -0.6]


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [(b"%04d" % i, int(i < 5)) for i in range(1000)] + [
        (b"0000", 1),
        (b"none", None),
    ]
    examples_df = make_df(spark, rows, "text BINARY, label INT")
    sample = collect_sample(examples_df, SampleLimit(rows=40))
    assert (
        sample["label"].count(0),
        sample["label"].count(1),
        len(sample["text"]),
    ) == (40, 5, 45)
    assert sample == collect_sample(examples_df.repartition(7), SampleLimit(rows=40))
    assert (
        collect_sample(examples_df, SampleLimit(rows=40, text_bytes=40))["label"].count(
            0
        )
        == 10
    )


def test_labels_are_sampled_before_joining_documents(spark):
    docs = make_df(spark, [(i, "text") for i in range(500)])
    labels_df = make_df(
        spark, [(i, int(i < 3)) for i in range(500)], "doc_id BIGINT, toxic INT"
    )
    joined_df = with_sampled_labels(docs, labels_df, "toxic", SampleLimit(rows=30))
    assert dict(joined_df.groupBy("toxic").count().collect()) == {0: 30, 1: 3}
