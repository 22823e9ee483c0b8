"""Tests for summary expansion and for seeded jobs that cannot be expressed in SQL."""

import re
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from strongroom.plans.prepare import queries
from tests.support import assert_count_close, database, collect_sorted_rows, sample_dir

CODE_LISTS = [
    {
        "list_name": name,
        "entry_code": code,
        "entry_name": f"{name} {code}",
        "probability": weight,
    }
    for name in ("bank", "branch")
    for code, weight in (("01", 3.0), ("02", 1.0), ("03", 0.0), ("04", None))
]
JANUARY = {"customer_number": 1, "snapshot_month": date(2020, 1, 31)}


def assert_distribution(values, proportions):
    """Assert that only the expected values occur, in approximately the given proportions."""
    counts = Counter(values)
    assert counts.keys() <= proportions.keys()
    for value, proportion in proportions.items():
        assert_count_close(counts[value], proportion * counts.total())


def read_csv_folder(spark, folder):
    return spark.read.csv(folder, header=True, multiLine=True)


def run_and_assert_order_independent(spark, job, inputs, target, **tables):
    """Return a seeded job's rows, asserting that reversing the input rows does not change them."""
    rows = collect_sorted_rows(job(spark, inputs(**tables), target))
    reversed_tables = {name: table[::-1] for name, table in tables.items()}
    assert collect_sorted_rows(job(spark, inputs(**reversed_tables), target)) == rows
    return rows


def drop_column(source_dir, table, column):
    path = Path(source_dir, f"{table}.parquet")
    pq.write_table(pq.read_table(path).drop_columns(column), path)


def make_clean_products(n):
    """Build ``n`` rows that trigger no cleaning rule for each of four fault injection targets."""
    tables = {
        "base_deposit": ("account_id", {"balance": "5"}),
        "base_card": ("card_id", {"status": "ACTIVE", "customer_number": "c"}),
        "base_lending": (
            "loan_id",
            {"loan_amount": "5", "disbursement_date": "2020-01-01"},
        ),
        "base_transaction": (
            "txn_id",
            {"trans_amount": "5", "trans_timestamp": "2024-01-01"},
        ),
    }
    return {
        t: [{key: f"k{i}", **row} for i in range(n)] for t, (key, row) in tables.items()
    }


def test_audit_distinguishes_detected_from_undetected_faults(spark, inputs):
    audit_df = queries.fault_detection_audit(spark, inputs(**make_clean_products(3000)))
    detection_rates = dict(
        collect_sorted_rows(audit_df.filter("rows_hit > 0"), "fault", "flagged_share")
    )
    undetected = {"expire", "block", "recase", "orphan", "wrong_lv2"}
    assert audit_df.count() == 19 and len(detection_rates) == 12
    assert all(
        rate == (fault not in undetected) for fault, rate in detection_rates.items()
    )


def test_audit_counts_only_rules_triggered_by_each_fault(spark):
    audit_df = queries.fault_detection_audit(spark, sample_dir("sf0.1"))
    detection_rates = dict(collect_sorted_rows(audit_df, "fault", "flagged_share"))
    undetected = {
        "duplicate",
        "respell_sex",
        "null_register_date",
        "null_legal_id",
        "late_event",
    }
    undetected |= {"expire", "block", "recase", "orphan", "wrong_lv2"}
    assert (
        len(detection_rates) == 19
        and {fault for fault, rate in detection_rates.items() if rate == 0}
        == undetected
    )
    # A day/month swap is detectable only if the day exceeds 12, and in only one of four formats.
    assert 0.1 < detection_rates.pop("reformat_birth") < 0.2
    assert all(
        rate > 0.9 for fault, rate in detection_rates.items() if fault not in undetected
    )
