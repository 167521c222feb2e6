"""Small tables for the corpus operators; all texts here are made up for the tests."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, start int"


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture
def documents(spark):
    """Documents from {doc_id: text}, with columns whose names operators use themselves."""

    def make(texts, langs=None):
        rows = [(k, t, (langs or {}).get(k), None, None, "x", 1) for k, t in (texts.items() if isinstance(texts, dict) else texts)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make
