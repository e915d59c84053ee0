"""Fixtures for the corpus operators' tests."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """A few documents with everything that goes wrong; made up for these tests."""
    prose = "One two three four five six. Seven eight nine ten eleven twelve. " * 3
    rows = [
        (1, prose, "en", "a"),
        (2, prose.upper(), "en", "a"),
        (3, prose + "More.", None, None),
        (4, None, None, "a"),
        (5, "", "en", "b"),
        (6, " \n\t ", None, "b"),
        (7, "ÀÉ ß 東京 \x1f x y", "fr", "b"),
        (7, "ÀÉ ß 東京 \x1f x y", "fr", "b"),
        (None, "no id here", "en", None),
        (8, "word " * 60_000, "en", "c"),
        (9, "x" * 200_000, "en", "c"),
    ]
    rows = [(i, t, lang, s, len(t) if t else None) for i, t, lang, s in rows]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT)
