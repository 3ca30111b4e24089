import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, table, with_conflicting_columns
from valuesieve.llm.jobs import pack_documents
from valuesieve.llm.packing import (
    first_fit_decreasing,
    estimate_group_count,
    pack_chunks,
    build_padded_sequences,
    tokenize_and_chunk,
)
from valuesieve.llm.tokens import Encoder, read_tokenizer

FRAGMENTS = [
    *(
        "a",
        "Word",
        "é",
        "à",
        "'s",
        "'",
        "12",
        "!",
        "日",
        "\N{GRINNING FACE}",
        "<|endoftext|>",
    ),
    *(".", ",", "Z", "ß", "×", "ж", " the"),
    *(
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\x1c",
        "\x85",
        "\xa0",
        "\N{EM SPACE}",
        "\N{IDEOGRAPHIC SPACE}",
    ),
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


def sequence_lengths(chunks):
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    encoded = encoder.encode([text.encode() for text in texts])
    assert list(map(unpacked, encoded)) == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    (ids,) = Encoder(tokenizer_json).encode([b"Two  Words"])
    assert unpacked(ids) == encode_text(
        Tokenizer.from_str(tokenizer_json), "Two  Words"
    )


@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    bin_loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + sizes[item] <= 20
        )
        expected[item] = [bin_index, bin_loads[bin_index]]
        bin_loads[bin_index] += sizes[item]
    assert dict(enumerate(first_fit_decreasing(sizes, 20).tolist())) == expected


def test_edge_case_texts_round_trip_through_packed_sequences(odd_docs, tokenizer):
    chunks = tokenize_and_chunk(
        with_conflicting_columns(odd_docs, "start", "length"), max_tokens=512
    )
    packed = pack_chunks(chunks, 3, max_tokens=512)
    sequences = build_padded_sequences(packed, max_tokens=512, pad_id=7).collect()
    ids = {row.sequence_id: unpacked(row.token_ids) for row in sequences}
    for row in sequences:
        assert ids[row.sequence_id][row.n_tokens :] == [7] * (512 - row.n_tokens)
    restored = defaultdict(list)
    for chunk in sorted(packed.collect(), key=lambda chunk: chunk.start):
        restored[chunk.doc_id] += ids[chunk.sequence_id][chunk.offset :][: chunk.length]
    assert restored == {
        i: [*encode_text(tokenizer, text), 1] for i, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_packing_is_partition_independent_with_ties_duplicates_and_null_ids(spark):
    rows = [(i % 9 or None, 0, 3, "stale") for i in range(30)]
    chunks = make_df(
        spark, rows, "doc_id BIGINT, start BIGINT, length BIGINT, offset STRING"
    )
    chunks = with_conflicting_columns(chunks, "group")
    first, second = (
        pack_chunks(chunks.repartition(n), 2, max_tokens=9).collect() for n in (1, 5)
    )
    assert set(first) == set(second)
    assert sum(sequence_lengths(first)) == 90


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_rows_do_not_skew_groups(spark, doc_id):
    chunks = pack_chunks(
        tokenize_and_chunk(make_df(spark, [(doc_id, "a b c")] * 3000)), 10
    ).collect()
    assert sum(sequence_lengths(chunks)) == 3000 * 4
    assert np.bincount([chunk.sequence_id % 10 for chunk in chunks]).max() < 400


def test_handles_empty_input(no_docs):
    assert (
        pack_chunks(
            tokenize_and_chunk(no_docs), estimate_group_count(no_docs)
        ).collect()
        == []
    )


def test_job_packs_every_token_once_with_little_padding(spark, corpus, tokenizer):
    chunks = pack_documents(spark, corpus).collect()
    ids = {
        d["doc_id"]: [*encode_text(tokenizer, d["text"]), 1]
        for d in table(corpus, "documents")
    }
    packed_counts = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = np.array(ids[chunk.doc_id], "<u4")
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start :][: chunk.length].tobytes()
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 2048
    assert sum(lengths) > 0.99 * 2048 * len(lengths)
