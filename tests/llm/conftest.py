"""Helpers for tests of the corpus operators."""

import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Builds a documents table from texts, or from (doc_id, text) pairs."""

    def build(rows, more=None):
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        full = [(i, t, "en", f"s{(i or 0) % 3}", len(t or "")) for i, t in pairs]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")

    return build
