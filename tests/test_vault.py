"""Tests for Data Vault rules on small histories, and for incremental and idempotent loading."""

from datetime import date
from pathlib import Path

import pytest
from strongroom.plans.vault import queries
from strongroom.plans.vault.loading import load_vault
from strongroom.plans.warehouse import DerivedWarehouse, StoredWarehouse
from tests.support import (
    APR,
    JAN,
    JUL,
    OCT,
    assert_rows_equal,
    collect_sorted_rows,
    get_parquet_mtimes,
)

CARD_TABLES = ("hub_card", "lnk_customer_card", "sat_card_details")


def make_card(card_id, status, load_ts, customer="c1"):
    return {
        "card_id": card_id,
        "status": status,
        "load_ts": load_ts,
        "customer_number": customer,
    }


CARDS = [
    make_card("k1", "active", JAN),
    make_card("k1", "ACTIVE", JAN),
    make_card("K1", "Blocked", APR),
    make_card("k2", "ACTIVE", APR),
    make_card("k1", "ACTIVE", JUL, customer="c2"),
    make_card("NULL", None, JUL, customer=None),
    make_card("k2", "ACTIVE", OCT),
]


def assert_cards_loaded(spark, source_dir, warehouse):
    for table in CARD_TABLES:
        assert_rows_equal(warehouse[table], DerivedWarehouse(spark, source_dir)[table])


def test_hub_keeps_first_seen_key_casing_and_one_null_row(spark, inputs):
    hub_df = DerivedWarehouse(spark, inputs(base_card=CARDS))["hub_card"]
    assert_rows_equal(
        hub_df.select("card_id", "load_ts"), [("k1", JAN), ("k2", APR), (None, JUL)]
    )


def test_satellite_keeps_duplicates_within_load_but_skips_previously_seen_versions(
    spark, inputs
):
    satellite_df = DerivedWarehouse(spark, inputs(base_card=CARDS))["sat_card_details"]
    expected = [
        ("ACTIVE", JAN),
        ("ACTIVE", JAN),
        ("BLOCKED", APR),
        ("ACTIVE", APR),
        (None, JUL),
    ]
    assert_rows_equal(satellite_df.select("status", "load_ts"), expected)


def test_satellite_job_appends_without_rewriting_existing_files(spark, inputs, target):
    queries.sat_card_details(spark, inputs(base_card=CARDS[:4]), target)
    mtimes_before = get_parquet_mtimes(target)
    source_dir = inputs(base_card=CARDS)
    satellite_df = queries.sat_card_details(spark, source_dir, target)
    assert_rows_equal(
        satellite_df, DerivedWarehouse(spark, source_dir)["sat_card_details"]
    )
    assert mtimes_before.items() <= get_parquet_mtimes(target).items()


def test_latest_compare_appends_version_when_status_reverts(spark, inputs, target):
    queries.sat_card_latest_compare(spark, inputs(base_card=CARDS[:4]), target)
    mtimes_before = get_parquet_mtimes(target)
    history_df = queries.sat_card_latest_compare(spark, inputs(base_card=CARDS), target)
    assert (
        history_df.count() == 5
        and mtimes_before.items() <= get_parquet_mtimes(target).items()
    )
    reverted_df = history_df.filter("is_return = 1").select(
        "status", "previous_status", "version_no"
    )
    assert_rows_equal(reverted_df, [("ACTIVE", "BLOCKED", 3)])


def test_change_capture_emits_insert_when_deleted_key_reappears(spark, inputs):
    cards = [
        make_card("k", "A", JAN),
        make_card("other", "A", APR),
        make_card("K", "A", JUL),
        make_card("k", "B", OCT),
    ]
    changes_df = queries.extract_change_capture(spark, inputs(base_card=cards))
    assert_rows_equal(
        changes_df.filter("hub_hk = upper(md5('K'))").select("load_ts", "change_type"),
        [(JAN, "INSERT"), (APR, "DELETE"), (JUL, "INSERT"), (OCT, "UPDATE")],
    )


def test_date_after_reporting_date_is_nulled_and_flagged(spark, inputs):
    source_dir = inputs(
        base_lending=[{"loan_id": "k", "disbursement_date": "2024-06-02"}]
    )
    cases = {date(2024, 6, 1): (None, 1), date(2024, 6, 2): (date(2024, 6, 2), 0)}
    for as_of, expected in cases.items():
        loans_df = DerivedWarehouse(spark, source_dir, as_of)["sat_loan_details"]
        assert collect_sorted_rows(
            loans_df, "disbursement_date", "is_disbursement_date_suspect"
        ) == [expected]


def test_incremental_load_is_append_only_and_idempotent(spark, inputs, target):
    warehouse = StoredWarehouse(spark, target)
    load_vault(DerivedWarehouse(spark, inputs(base_card=CARDS[:4])), warehouse)
    mtimes_before = get_parquet_mtimes(target)
    source_dir = inputs(base_card=CARDS)
    for _ in range(2):
        load_vault(DerivedWarehouse(spark, source_dir), warehouse)
        assert_cards_loaded(spark, source_dir, warehouse)
    assert mtimes_before.items() <= get_parquet_mtimes(target).items()


def test_rows_older_than_high_water_mark_are_skipped(spark, inputs, target):
    warehouse = StoredWarehouse(spark, target)
    for cards in ([make_card("k1", "A", APR)], [make_card("k2", "A", JAN)]):
        load_vault(DerivedWarehouse(spark, inputs(base_card=cards)), warehouse)
    assert collect_sorted_rows(warehouse["hub_card"], "card_id") == [("k1",)]


def test_full_refresh_discards_history_and_allows_later_incremental_loads(
    spark, inputs, target
):
    warehouse = StoredWarehouse(spark, target)
    load_vault(
        DerivedWarehouse(spark, inputs(base_card=[make_card("old", "A", OCT)])),
        warehouse,
    )
    load_vault(
        DerivedWarehouse(spark, inputs(base_card=CARDS[:4])),
        warehouse,
        full_refresh=True,
    )
    source_dir = inputs(base_card=CARDS)
    load_vault(DerivedWarehouse(spark, source_dir), warehouse)
    assert_cards_loaded(spark, source_dir, warehouse)


@pytest.mark.parametrize(
    "job", [queries.sat_card_details, queries.sat_card_latest_compare]
)
def test_rerun_does_not_write_new_batch(spark, inputs, target, job):
    source_dir = inputs(
        base_card=[make_card("k", "ACTIVE", JAN), make_card("k", "ACTIVE", APR)]
    )
    for _ in range(2):
        job(spark, source_dir, target)
        assert len(list(Path(target).glob("curated/*/batch=*"))) == 1


def test_each_incremental_load_is_compared_with_latest_stored_version(
    spark, inputs, target
):
    states = zip(("ACTIVE", "active", "BLOCKED", "ACTIVE"), (JAN, APR, JUL, OCT))
    cards = [make_card("k", status, load_ts) for status, load_ts in states]
    for card in cards:
        history_df = queries.sat_card_latest_compare(
            spark, inputs(base_card=[card]), target
        )
    assert_rows_equal(
        history_df.select("version_no", "previous_status", "is_return"),
        [(1, None, 0), (2, "ACTIVE", 0), (3, "BLOCKED", 1)],
    )
    assert_rows_equal(
        history_df, queries.sat_card_latest_compare(spark, inputs(base_card=cards))
    )


def test_link_hash_collision_keeps_both_rows_across_loads(spark, inputs, target):
    cards = [
        make_card("C", "A", JAN, customer="A||B"),
        make_card("B||C", "A", APR, customer="A"),
    ]
    source = DerivedWarehouse(spark, inputs(base_card=cards))
    warehouse = StoredWarehouse(spark, target)
    load_vault(source, warehouse)
    links = collect_sorted_rows(warehouse["lnk_customer_card"])
    assert len(links) == 2 and links[0][0] == links[1][0]
    assert_rows_equal(source["lnk_customer_card"], links)
