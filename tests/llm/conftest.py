"""Small document tables for the corpus jobs."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Makes a table with the columns of ``documents`` from (id, text) or (id, text, lang) rows."""

    def make(rows):
        return spark.createDataFrame([(i, t, *(rest or [None]), "s", len(t or "")) for i, t, *rest in rows],
                                     DOCUMENTS)

    return make


@pytest.fixture
def odd_rows():
    """Null ids and texts, empty, blank and very long texts, and a repeated row."""
    return [(None, "alpha beta gamma delta"), (1, None), (2, ""), (3, " \n\t"), (4, "alpha beta gamma delta"),
            (4, "alpha beta gamma delta"),
            (5, "Ünïcode 日本語 text"), (6, "word " * 60_000), (7, "x" * 100_000)]
