"""Helpers for the corpus tests: all texts are made up by the tests."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string"


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (id, text) pairs."""
    return lambda *rows: spark.createDataFrame([(i, t, None, None) for i, t in rows], DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")

    def read(name: str) -> bytes:
        with open(os.path.join(folder, name), "rb") as file:
            return file.read()

    return read
