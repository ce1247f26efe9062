"""Rows that the operators must cope with: nulls, empty and long texts, ties, repeats and extra columns."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, lang string, keep_id string, at int"
SENTENCE = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix a box of old black jugs tonight again"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with columns whose names the operators use themselves."""
    rows = [
        (1, SENTENCE, "en", "x", 1),
        (2, SENTENCE.replace(" ", "\n ", 3), "en", "x", 1),
        (3, None, None, None, None),
        (4, "", "en", None, 0),
        (5, " \t\n", None, "y", 0),
        (6, "12 345 ... !!", "en", "y", 0),
        (7, "¿Dónde está 日本 👩‍👩‍👧 é \x00 end?", "es", "y", 0),
        (8, "word " * 30_000 + SENTENCE, "en", "y", 0),
        (8, "the same id once more", "en", "y", 0),
        (None, "no id", "en", "y", 0),
        (10, f"{SENTENCE} and more", "en", "x", 1),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
