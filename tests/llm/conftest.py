"""Small documents for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import os

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """A function from texts to a table of documents with ids 0, 1, ..."""

    def make(texts, langs=None):
        rows = [(i, t, langs[i] if langs else "en", "a", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENT)

    return make
