"""Helpers that build small document tables for the tests of this folder."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts (ids from 0) or (id, text) pairs."""
    def build(rows, partitions=3):
        pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
        full = [(i, text, "en", "made", len(text or "")) for i, text in pairs]
        return spark.createDataFrame(full, COLUMNS).repartition(partitions)

    return build
