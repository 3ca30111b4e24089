import base64
import hashlib
import os
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    make_df,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import FRAGMENTS, unpacked
from valuesieve.llm import alignment
from valuesieve.llm.alignment import (
    Aligner,
    align_tokens,
    count_pairs,
    group_ids,
    compute_overlaps,
    score_links,
)
from valuesieve.llm.jobs import align_tokenizers
from valuesieve.llm.tokens import SentencePieceEncoder, read_piece_model, read_tokenizer
from valuesieve.workspace import stage

PIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
FRAGMENT_STRATEGY = st.sampled_from(
    [*FRAGMENTS, "<s>", "<unk>", "<0x41>", "\x00", ";", "\xad", PIECE_SPACE]
)
TEXTS_STRATEGY = st.lists(
    st.lists(FRAGMENT_STRATEGY, max_size=12).map("".join) | st.text(), min_size=1
)


class ReferenceAligner:
    """Brute-force aligner that encodes whole texts and maps each byte to a token per tokenizer."""

    def __init__(self):
        self.a = Tokenizer.from_str(read_tokenizer())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=read_piece_model())
        ranks = (
            Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
            .read_bytes()
            .splitlines()
        )
        self.a_bytes = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, ranks)
        }

    def b_bytes(self, token_id):
        piece = self.b.id_to_piece(token_id)
        if self.b.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace(PIECE_SPACE, " ").encode()

    def align(self, text):
        """Return a text's counts and serialized groups, plus the token id pair of each link."""
        a_ids = self.a.encode(f" {text}", add_special_tokens=False).ids
        b_ids = self.b.encode(text or "")
        token_bytes = [self.a_bytes[token_id] for token_id in a_ids], list(
            map(self.b_bytes, b_ids)
        )
        if not text or any(
            b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
        ):
            return (0, 0, 0, 0, ""), []
        byte_to_token = (
            [index for index, token in enumerate(tokens) for _ in token]
            for tokens in token_bytes
        )
        links = sorted(set(zip(*byte_to_token, strict=True)))
        groups = []
        for (i, j), (prev_i, prev_j) in zip(links, [(-1, -1), *links]):
            if i != prev_i and j != prev_j:
                groups.append(([], []))
            groups[-1][0].extend([str(a_ids[i])] * (i != prev_i))
            groups[-1][1].extend([str(b_ids[j])] * (j != prev_j))
        serialized = ";".join("|".join(map(",".join, group)) for group in groups)
        return (len(a_ids), len(b_ids), len(groups), len(links), serialized), [
            (a_ids[i], b_ids[j]) for i, j in links
        ]

    def scored(self, texts):
        alignments = list(map(self.align, texts))
        counts = Counter(pair for _, links in alignments for pair in set(links))
        max_counts = Counter()
        for (a_id, _), count in counts.items():
            max_counts[a_id] = max(max_counts[a_id], count)
        best_pairs = {
            pair for pair, count in counts.items() if count == max_counts[pair[0]]
        }
        return [
            (
                *summary,
                sum(pair in best_pairs for pair in links),
                sum(map(counts.get, links)),
            )
            for summary, links in alignments
        ]


@pytest.fixture(scope="module")
def plain():
    return ReferenceAligner()


@pytest.fixture(scope="module")
def aligner():
    return Aligner(read_tokenizer(), read_piece_model())


@pytest.fixture(scope="module")
def piece_encoder():
    return SentencePieceEncoder(read_piece_model())


@given(st.sets(st.integers(1, 39)), st.sets(st.integers(1, 39)))
def test_groups_and_links_match_byte_range_overlaps(a_boundaries, b_boundaries):
    a_sizes, b_sizes = (
        np.diff([0, *sorted(offsets), 40]) for offsets in (a_boundaries, b_boundaries)
    )
    a_ranges, b_ranges = (
        list(zip(accumulate([0, *sizes]), accumulate(sizes)))
        for sizes in (a_sizes, b_sizes)
    )
    overlaps = compute_overlaps(a_sizes, b_sizes)
    shared_boundaries = a_boundaries & b_boundaries
    for groups, ranges in (overlaps.a_groups, a_ranges), (overlaps.b_groups, b_ranges):
        assert groups.tolist() == [
            sum(offset <= start for offset in shared_boundaries) for start, _ in ranges
        ]
    pairs = ((i, j) for i in range(len(a_ranges)) for j in range(len(b_ranges)))
    expected_links = [
        (i, j)
        for i, j in pairs
        if a_ranges[i][0] < b_ranges[j][1] and b_ranges[j][0] < a_ranges[i][1]
    ]
    assert (
        sorted(zip(overlaps.a_linked, overlaps.b_linked, strict=True)) == expected_links
    )


def test_million_staggered_tokens_form_one_group():
    overlaps = compute_overlaps(np.full(500_000, 2), np.r_[1, np.full(499_999, 2), 1])
    assert not overlaps.a_groups.any() and not overlaps.b_groups.any()
    assert len(overlaps.a_linked) == 1_000_000


@settings(max_examples=400, deadline=None)
@given(texts=TEXTS_STRATEGY)
def test_per_word_encoding_matches_sentencepiece(plain, piece_encoder, texts):
    assert piece_encoder._by_word
    encoded = piece_encoder.encode([(text and f" {text}").encode() for text in texts])
    assert list(map(unpacked, encoded)) == list(map(plain.b.encode, texts))


@settings(max_examples=400, deadline=None)
@given(texts=TEXTS_STRATEGY)
def test_alignment_matches_bytewise_reference(plain, aligner, texts):
    ((_, columns),) = aligner.align(pa.array(texts, pa.string()).cast(pa.binary()))
    actual = list(zip(*columns[:4], columns[4].to_pylist(), strict=True))
    assert actual == [plain.align(text)[0] for text in texts]


@pytest.mark.parametrize("broadcast_pairs", [-1, 10**6])
def test_handles_edge_case_rows_and_empty_input(
    spark, plain, no_docs, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(alignment, "MAX_BROADCAST_PAIRS", broadcast_pairs)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 200)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "<|endoftext|>"),
        (None, f"a{PIECE_SPACE}b"),
    ]
    aligned_df = stage(
        align_tokens(with_conflicting_columns(make_df(spark, rows), "links", "n_a"))
    )
    scored_df = score_links(
        with_conflicting_columns(aligned_df, "n_best", "row", "block"),
        count_pairs(aligned_df),
    )
    expected = plain.scored([text for _, text in rows])
    assert Counter(map(tuple, scored_df.collect())) == Counter(
        (doc_id, *values[:5], *["clash"] * 3, *values[5:])
        for (doc_id, _), values in zip(rows, expected)
    )
    assert expected[-1] == (0, 0, 0, 0, "", 0, 0)
    empty_df = align_tokens(no_docs)
    assert score_links(empty_df, count_pairs(empty_df)).collect() == []
    assert {
        row[-2:] for row in score_links(aligned_df, count_pairs(empty_df)).collect()
    } == {(0, 0)}


def test_counts_pairs_once_per_document_and_marks_all_ties_as_best(spark, plain):
    pairs_df = count_pairs(align_tokens(make_df(spark, [(1, "12 12 12"), (2, "12")])))
    actual = {plain.b.id_to_piece(row.b_id): row[2:] for row in pairs_df.collect()}
    assert actual == dict.fromkeys([PIECE_SPACE, "1", "2"], (2, True))


def test_both_sides_of_group_decode_to_same_bytes(spark, plain):
    texts = ["Unbelievably, 2024 naïve 日本語", ""]
    aligned_df = align_tokens(make_df(spark, list(enumerate(texts))))
    rows_by_id = by_id(aligned_df.withColumn("groups", group_ids(col("groups"))))
    a_decoded = [
        b"".join(map(plain.a_bytes.get, group.a_ids)) for group in rows_by_id[0].groups
    ]
    assert a_decoded == [
        b"".join(map(plain.b_bytes, group.b_ids)) for group in rows_by_id[0].groups
    ]
    assert b"".join(a_decoded).decode() == f" {texts[0]}"
    assert rows_by_id[1].groups == []


def test_job_matches_brute_force(spark, corpus, plain):
    docs = table(corpus, "documents")
    rows_by_id = by_id(align_tokenizers(spark, corpus))
    assert len(rows_by_id) == len(docs)
    for doc, expected in zip(
        docs, plain.scored([doc["text"] for doc in docs]), strict=True
    ):
        digest = expected[4] and hashlib.sha256(expected[4].encode()).hexdigest()
        assert rows_by_id[doc["doc_id"]][1:] == (*expected[:4], *expected[5:], digest)
