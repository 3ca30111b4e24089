from __future__ import annotations

import os

import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, make_df


@pytest.fixture(scope="session")
def corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def odd_docs(spark):
    """Return one document per edge-case text, with ids from 0 and mostly null metadata."""
    rows = [
        (i, text, "en" if i % 2 else None, None, None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return make_df(spark, rows, DOCUMENT_SCHEMA)


@pytest.fixture
def no_docs(spark):
    return make_df(spark, [], DOCUMENT_SCHEMA)
