"""Small document tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string, kept string, _row string"

#: A null text, an empty one, white space only, copies, a very long text and null attributes.
ODD = [
    (1, None, "en", "a"), (2, "", "en", "a"), (3, " \n\t ", None, None), (4, "same words here again", "en", "a"),
    (5, "same words here again", "en", None), (6, "long " * 30000, "de", "b"), (7, "é😀 " * 25, None, "b"),
    (8, "1 " * 30000, "de", "b"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd rows with extra columns named like columns that operators add."""
    return spark.createDataFrame([(*row, "x", "y", "z") for row in ODD], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
