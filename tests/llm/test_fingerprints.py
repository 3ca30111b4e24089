import math
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, get, lit, when, xxhash64
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    by_id,
    make_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from valuesieve.llm import fingerprints
from valuesieve.llm.fingerprints import (
    signatures_to_hex,
    build_lexicon,
    imatch_signatures,
    signature_similarity,
)

TEXTS = [generate_text(seed, 150) for seed in range(120)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(make_df(spark, list(enumerate(TEXTS))))


def term_ids(text):
    return {xxh64_intdigest(word.encode(), 42) for word in text.split()}


def as_signed(value):
    return value - (value >> 63 << 64)


def reference_signatures(terms, boundaries):
    """Yield a chained hash of each subset's terms and the boundaries within its range."""
    ordered = sorted({*map(as_signed, terms), *boundaries})
    subsets = [ordered]
    for start, end in pairwise(boundaries):
        wrapped = ordered[ordered.index(start) :] + ordered
        subsets.append(wrapped[: wrapped.index(end)])
    for subset in subsets:
        digest = 42
        for term in subset:
            digest = xxh64_intdigest(term.to_bytes(8, "little", signed=True), digest)
        yield as_signed(digest) if set(subset) - set(boundaries) else 0


def collect_signatures(spark, lexicon, texts):
    rows_by_id = by_id(
        imatch_signatures(make_df(spark, list(enumerate(texts))), lexicon)
    )
    return [rows_by_id[i].signatures for i in range(len(texts))]


def test_lexicon_keeps_terms_within_document_frequency_band(lexicon):
    doc_frequencies = Counter(term for text in TEXTS for term in term_ids(text))
    expected = {
        term
        for term, n in doc_frequencies.items()
        if n > 1 and math.log(120 / n) >= math.log(10)
    }
    assert {row.term % 2**64 for row in lexicon.terms.collect()} == expected


@pytest.mark.parametrize("broadcast_terms", [0, 10**6])
def test_signatures_match_iff_subset_terms_match(
    spark, lexicon, monkeypatch, broadcast_terms
):
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", broadcast_terms)
    lexicon_terms = {row.term % 2**64 for row in lexicon.terms.collect()}
    subsets = [lexicon_terms] + [
        {
            term
            for term in lexicon_terms
            if (term - start) % 2**64 < (end - start) % 2**64
        }
        for start, end in pairwise(lexicon.cuts())
    ]
    assert [
        len(subset) / len(lexicon_terms) for subset in subsets[1:]
    ] == pytest.approx(lexicon.shares, abs=0.04)
    texts = [
        " ".join(TEXTS[0].split()[offset:]) for offset in (*range(0, 60, 4), 149, 150)
    ]
    results = list(
        zip(
            map(term_ids, texts), collect_signatures(spark, lexicon, texts), strict=True
        )
    )
    for (terms, signatures), (other_terms, other_signatures) in combinations(
        results, 2
    ):
        expected = [subset.isdisjoint(terms ^ other_terms) for subset in subsets]
        assert [a == b for a, b in zip(signatures, other_signatures, strict=True)][
            : len(subsets)
        ] == expected
    all_term_boundaries = lexicon.cuts(fingerprints.MIN_SHARE_OF_ALL_TERMS)
    for terms, signatures in results:
        lexicon_signatures = reference_signatures(terms & lexicon_terms, lexicon.cuts())
        assert signatures == [
            *lexicon_signatures,
            *reference_signatures(terms, all_term_boundaries),
        ]


def test_adding_one_word_preserves_similarity_for_any_lexicon_term_count(
    spark, lexicon
):
    lexicon_terms = {row.term % 2**64 for row in lexicon.terms.collect()}
    words = [
        word
        for word in dict.fromkeys(TEXTS[0].split())
        if term_ids(word) <= lexicon_terms
    ]
    unseen_text = " ".join(f"rare{i}" for i in range(100))
    signatures = collect_signatures(
        spark, lexicon, [" ".join([unseen_text, *words[:n]]) for n in range(12)]
    )
    pairs = make_df(
        spark, pairwise(signatures), "own ARRAY<BIGINT>, longer ARRAY<BIGINT>"
    )
    assert (
        pairs.agg(F.min(signature_similarity(col("own"), col("longer")))).first()[0]
        > 0.4
    )


def test_shuffle_join_salts_common_terms_and_empty_texts(spark, lexicon, monkeypatch):
    text = when(col("id") < 120, get(lit(TEXTS), col("id").cast("int")))
    text = text.when(col("id") % 2 == 0, "ka")
    docs = spark.range(160_000).select(col("id").alias("doc_id"), text.alias("text"))

    def compute_checksum():
        signatures_df = imatch_signatures(docs, lexicon)
        return signatures_df.agg(count("*"), bit_xor(xxhash64("doc_id", "signatures")))

    broadcast_rows = compute_checksum().collect()
    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", 0)
    shuffled_df = compute_checksum()
    assert shuffled_df.collect() == broadcast_rows
    assert "salt" in get_executed_plan(shuffled_df)


def test_lexicon_signatures_ignore_order_case_duplicates_and_non_lexicon_terms(
    spark, lexicon
):
    variant = ", ".join(reversed(TEXTS[0].upper().split())) + f" ka unheard {TEXTS[0]}"
    texts = [TEXTS[0], variant, variant.replace("unheard", "")]
    original, changed, reordered = collect_signatures(spark, lexicon, texts)
    assert (
        original[:25] == changed[:25] and original != changed and original == reordered
    )


@pytest.mark.parametrize("broadcast_digests", [0, 10**6])
def test_heavily_duplicated_text_does_not_change_lexicon(
    spark, lexicon, monkeypatch, broadcast_digests
):
    monkeypatch.setattr(
        fingerprints, "MAX_BROADCAST_DIGESTS", broadcast_digests, raising=False
    )
    lexicon_with_duplicates = build_lexicon(
        make_df(spark, list(enumerate(TEXTS + [TEXTS[0]] * 59)))
    )
    assert set(lexicon_with_duplicates.terms.collect()) == set(lexicon.terms.collect())


def test_similarity_reflects_overlap_despite_many_near_duplicates(spark):
    near_duplicates = [f"{TEXTS[0]} extra{i}" for i in range(60)]
    extended_text = " ".join([TEXTS[0], *(f"other{i}" for i in range(30))])
    docs = make_df(spark, list(enumerate([*TEXTS, *near_duplicates, extended_text])))
    signatures_df = imatch_signatures(docs, build_lexicon(docs))
    original_df = signatures_df.where("doc_id = 0").select(
        col("signatures").alias("original")
    )
    similarity = signature_similarity(col("signatures"), col("original"))
    scores = dict(
        signatures_df.crossJoin(original_df).select("doc_id", similarity).collect()
    )
    assert min(scores[i] for i in range(120, 180)) > 0.4
    assert 0 < scores[180] < sum(scores[i] for i in range(120, 180)) / 60
    assert max(scores[i] for i in range(1, 120)) < 0.2


def test_similarity_ignores_subsets_empty_on_both_sides(spark):
    left = lit([5, 0, 7, 0, -1])
    right = lit([6, 0, 7, 8, -1])
    row = (
        spark.range(1)
        .select(signature_similarity(left, right), signatures_to_hex(lit([-1, 10])))
        .first()
    )
    assert tuple(row) == (0.5, "f" * 16 + "0" * 15 + "a")


def test_edge_case_texts_collide_only_if_they_have_no_terms(odd_docs):
    docs = with_conflicting_columns(
        odd_docs.union(odd_docs), "term", "terms", "count", "key_0", "kept"
    )
    signatures_df = imatch_signatures(docs, build_lexicon(docs))
    signatures = {i: tuple(row.signatures) for i, row in by_id(signatures_df).items()}
    assert signatures[0] == signatures[1] == signatures[2]
    assert len(set(signatures.values())) == odd_docs.count() - 2
    assert not any(
        keyword in get_executed_plan(signatures_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_handles_null_id_and_empty_input(spark, lexicon, no_docs):
    assert list(
        by_id(imatch_signatures(make_df(spark, [(None, TEXTS[0])]), lexicon))
    ) == [None]
    assert imatch_signatures(no_docs, build_lexicon(no_docs)).collect() == []
