"""Tests for full rebuilds and incremental loads of the star schema."""

from datetime import datetime

import pytest

from strongroom.plans.mart.incremental import (
    CurrentTransactions,
    CustomerHistory,
    MonthlyActivity,
)
from strongroom.plans.reports.customers import build_risk_profile
from strongroom.plans.warehouse import DerivedWarehouse
from tests.support import APR, JUL, assert_rows_equal, collect_sorted_rows


def make_event(event_id, event_time, load_ts=APR, customer="c1"):
    return {
        "event_id": event_id,
        "customer_number": customer,
        "activity_name": "LOGIN",
        "activity_timestamp": event_time,
        "load_ts": load_ts,
    }


def test_peak_weekday_tie_resolves_to_earliest_day_from_sunday(spark, inputs):
    days = ("2024-03-02", "2024-03-09", "2024-03-31", "2024-03-31", "2024-03-04")
    source_dir = inputs(
        base_customer=[{"customer_number": "c1"}],
        base_activity=[make_event(f"e{n}", day) for n, day in enumerate(days)],
    )
    fact_df = DerivedWarehouse(spark, source_dir)["fact_activity_monthly"]
    measures = ("total_events", "active_days", "peak_weekday", "peak_weekday_count")
    assert collect_sorted_rows(fact_df, *measures) == [(5, 4, "Sunday", 2)]


def test_scd2_expire_and_insert_commit_atomically(
    spark, inputs, target, stop_before_commit
):
    profiles = [
        {"customer_number": "c", "sms": "N", "load_ts": APR},
        {"customer_number": "c", "sms": "Y", "load_ts": JUL},
    ]
    vault = DerivedWarehouse(spark, inputs(base_customer=profiles))
    history = CustomerHistory(spark, target)
    stop_before_commit(2)
    with pytest.raises(InterruptedError):
        history.catch_up(vault)
    assert collect_sorted_rows(history.stored.read(), "sms", "current_flag") == [
        ("N", 1)
    ]
    assert collect_sorted_rows(history.catch_up(vault), "sms", "current_flag") == [
        ("N", 0),
        ("Y", 1),
    ]


def test_incremental_table_rejects_vault_with_different_load_history(
    spark, inputs, target
):
    def build_vault(load_ts):
        source_dir = inputs(base_transaction=[{"txn_id": "t", "load_ts": load_ts}])
        return DerivedWarehouse(spark, source_dir)

    CurrentTransactions(spark, target).catch_up(build_vault(APR))
    with pytest.raises(RuntimeError, match="full refresh"):
        CurrentTransactions(spark, target).catch_up(build_vault(JUL))


def test_upsert_replaces_entire_transaction_even_when_date_changes(
    spark, inputs, target
):
    versions = [
        {
            "txn_id": "t",
            "trans_timestamp": "2024-01-05",
            "currency": "USD",
            "load_ts": APR,
        },
        {"txn_id": "T", "trans_timestamp": "2024-06-07", "load_ts": JUL},
    ]
    vault = DerivedWarehouse(spark, inputs(base_transaction=versions))
    transactions_df = CurrentTransactions(spark, target).catch_up(vault)
    assert_rows_equal(
        transactions_df.select("txn_id", "trans_timestamp", "currency", "update_count"),
        [("t", datetime(2024, 6, 7), None, 1)],
    )


def test_late_arriving_event_or_link_restates_only_affected_month(
    spark, inputs, target
):
    events = [
        make_event("e1", "2024-01-05"),
        make_event("e2", "2024-02-05"),
        make_event("e3", "2024-02-06", JUL),
        make_event("e2", "2024-02-05", JUL, customer="c2"),
    ]
    customers = [{"customer_number": number} for number in ("c1", "c2")]
    activity = MonthlyActivity(spark, target)
    source_dir = inputs(base_customer=customers, base_activity=events)
    result_df = activity.catch_up(DerivedWarehouse(spark, source_dir))
    assert activity.stored.partitions(activity.stored.batches()[-1]) == {"2024-02-01"}
    assert_rows_equal(
        result_df.select(
            "customer_id",
            "activity_month",
            "first_load_ts",
            "restatement_count",
            "late_events",
        ),
        [
            ("c1", "2024-01", APR, 0, 0),
            ("c1", "2024-02", APR, 1, 1),
            ("c2", "2024-02", JUL, 0, 0),
        ],
    )


def test_incremental_activity_matches_rebuild_for_late_and_updated_customers(
    spark, inputs, target
):
    events = [
        make_event("e1", "2024-01-05"),
        make_event("e2", "2024-02-05", customer="late"),
    ]
    first_load = [{"customer_number": "c1"}]
    later_load = [
        {"customer_number": number, "sms": "Y", "load_ts": JUL}
        for number in ("c1", "late")
    ]
    for customers in (first_load, first_load + later_load):
        vault = DerivedWarehouse(
            spark, inputs(base_customer=customers, base_activity=events)
        )
        rebuilt_df = vault["fact_activity_monthly"]
        activity = MonthlyActivity(spark, target)
        assert_rows_equal(
            activity.catch_up(vault).select(rebuilt_df.columns), rebuilt_df
        )
    assert rebuilt_df.count() == 2


@pytest.mark.parametrize(
    "maintained, table, key, changed, rows_written",
    [
        (CurrentTransactions, "base_transaction", "txn_id", "currency", 1),
        (CustomerHistory, "base_customer", "customer_number", "sms", 2),
    ],
)
def test_single_update_writes_only_affected_rows(
    spark, inputs, target, maintained, table, key, changed, rows_written
):
    rows = [
        *({key: f"k{n}"} for n in range(5000)),
        {key: "k7", changed: "X", "load_ts": JUL},
    ]
    mart_table = maintained(spark, target)
    mart_table.catch_up(DerivedWarehouse(spark, inputs(**{table: rows})))
    assert (
        mart_table.stored.read_batches(mart_table.stored.batches()[-1:]).count()
        == rows_written
    )
