"""Tests for data quality rules, their failure counts and result statuses."""

from collections import Counter
from dataclasses import replace

import pytest

from strongroom.plans.quality.declared import get_declared_rules
from strongroom.plans.warehouse import DerivedWarehouse

COLUMN = ("base_card", "customer_number")


@pytest.fixture
def warehouse(spark, inputs):
    customer_numbers = ("a", "a", "a", "b", "b", "A", " ", None, None)
    source_dir = inputs(
        base_card=[{"customer_number": number} for number in customer_numbers],
        base_customer=[{"customer_number": number} for number in ("b", "b", "c", None)],
    )
    return DerivedWarehouse(spark, source_dir)


def test_declared_rule_counts_by_layer_and_kind():
    rules = get_declared_rules()
    assert len(set(rules)) == 149
    assert Counter(rule.layer for rule in rules) == {
        "source": 12,
        "curated": 76,
        "mart": 61,
    }
    expected_kind_counts = {
        "not_null": 77,
        "unique": 27,
        "relationships": 23,
        "accepted_values": 22,
    }
    assert Counter(rule.kind for rule in rules) == expected_kind_counts
    assert sum(rule.severity == "warn" for rule in rules) == 10
    assert len(get_declared_rules("curated")) == 76
    with pytest.raises(ValueError, match="landing"):
        get_declared_rules("landing")
