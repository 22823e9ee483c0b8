"""Tests for dropping documents by ID with each size-dependent join strategy."""

import pytest

from strongroom.llm import corpus
from tests.llm.samples import documents
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    "broadcast_keys, filter_keys",
    [(1000, 1000), (0, 1000), (0, 0)],
    ids=["broadcast", "filtered", "shuffled"],
)
def test_drops_only_excluded_documents(spark, monkeypatch, broadcast_keys, filter_keys):
    monkeypatch.setattr(corpus, "BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr(corpus, "FILTER_KEYS", filter_keys)
    retained_rows = [
        *((n, f"text {n}") for n in range(1, 600, 2)),
        (1, None),
        (1, None),
    ]
    excluded_rows = [
        *((n, f"text {n}") for n in range(0, 600, 2)),
        (0, ""),
        (None, "no id"),
    ]
    result = corpus.without_documents(
        documents(spark, retained_rows + excluded_rows), documents(spark, excluded_rows)
    )
    assert_rows_equal(result, documents(spark, retained_rows))
