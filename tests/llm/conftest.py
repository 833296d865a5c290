"""Small tables of texts for the corpus jobs."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Make ``documents`` from (id, text) pairs, with extra columns whose names might clash."""

    def make(rows):
        data = [(i, t, "block", None, k) for k, (i, t) in enumerate(rows)]
        return spark.createDataFrame(data, "doc_id long, text string, class string, share string, n long")

    return make


# Made up for the tests: words that no sentence has in this order.
@pytest.fixture(scope="session")
def prose():
    return lambda start, n: " ".join(f"w{k * 7919 % 10007}" for k in range(start, start + n))
