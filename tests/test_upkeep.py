"""Tests for vault compaction, load rollback and masked mart exports."""

import hashlib
import hmac
from pathlib import Path

import pytest

from strongroom.functions.hashing import hmac_sha256
from strongroom.plans.vault import queries
from strongroom.sources.inputs import create_local_relation
from tests.support import APR, JAN, JUL, OCT, assert_rows_equal, collect_sorted_rows
from tests.test_vault import CARD_TABLES, make_card

CARDS = [
    make_card("old", "ACTIVE", JAN),
    make_card("old", "BLOCKED", APR),
    make_card("again", "ACTIVE", APR),
    make_card("once", "ACTIVE", APR),
    make_card("other", "ACTIVE", JUL),
    make_card("old", "BLOCKED", OCT),
    make_card("AGAIN", "ACTIVE", OCT),
    make_card("AGAIN", "ACTIVE", OCT),
]


def collect_card_tables(warehouse):
    return [collect_sorted_rows(warehouse[table]) for table in CARD_TABLES]


def hmac_token(value, key=b"export-demo"):
    return (
        None
        if value is None
        else hmac.new(key, value.encode(), "sha256").hexdigest().upper()
    )


@pytest.mark.parametrize("key", [b"", b"short", b"long" * 40])
def test_hmac_sha256_matches_standard_library(spark, key):
    values = [None, "", "a", "A", "Nguyễn" * 50]
    tokens_df = create_local_relation(spark, zip(values), "value string").select(
        hmac_sha256("value", key)
    )
    assert_rows_equal(tokens_df, [(hmac_token(value, key),) for value in values])
