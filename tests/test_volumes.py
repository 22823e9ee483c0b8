"""Tests for bytes per row in files, shuffles and broadcasts. All data is synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strongroom.operators.combine import prefilter_by_keys
from strongroom.plans.mart.activity import aggregate_monthly_counters
from strongroom.plans.mart.facts import FACTS
from strongroom.plans.runs.backfill import compute_entity_counts
from strongroom.plans.vault.entities import ACTIVITY
from strongroom.plans.vault.loading import catch_up, refresh_vault
from strongroom.plans.vault.staging import Staged, stage
from strongroom.plans.vault.tables import VAULT_TABLES, get_entity_tables
from strongroom.plans.warehouse import DerivedWarehouse, StoredWarehouse
from strongroom.sources.batch_tables import AppendTable
from tests.support import (
    APR,
    JAN,
    assert_rows_equal,
    sum_plan_metric,
    collect_sorted_rows,
    write_inputs,
)

NUM_EVENTS = 60_000
EVENT_TABLES = (ACTIVITY.hub, ACTIVITY.link, ACTIVITY.satellite)


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    """Create two loads of app events, each large enough for two tasks, and ten known customers."""
    events = [
        {
            "event_id": f"e{n}",
            "customer_number": f"c{n % 11}",
            "activity_name": "LOGIN",
            "activity_timestamp": "2024-01-01",
            "load_ts": (JAN, APR)[n % 2],
        }
        for n in range(NUM_EVENTS)
    ]
    customers = [{"customer_number": f"c{n}"} for n in range(10)]
    source_dir = tmp_path_factory.mktemp("events")
    write_inputs(source_dir, base_activity=events, base_customer=customers)
    return DerivedWarehouse(spark, str(source_dir))


@pytest.fixture(scope="module")
def vault(spark, extracts):
    warehouse = StoredWarehouse(spark)
    refresh_vault(extracts, warehouse)
    return warehouse


def test_stored_hash_uses_about_sixteen_bytes(vault):
    files = Path(vault.path(ACTIVITY.link)).rglob("*.parquet")
    assert (
        2 * 14 * NUM_EVENTS
        < sum(file.stat().st_size for file in files)
        < 2 * 20 * NUM_EVENTS
    )


def test_shared_load_is_shuffled_once_without_hash_keys_into_bounded_partitions(
    extracts,
):
    staged = stage(ACTIVITY, extracts[ACTIVITY.raw], extracts.as_of)
    with staged.shared(20_000_000) as load:
        assert [
            sum_plan_metric(table.rows(load)) for table in get_entity_tables(ACTIVITY)
        ] == [0, 0, 0]
        assert load.raw.rdd.getNumPartitions() > 20
        plan = load.raw._jdf.queryExecution().executedPlan().toString()
    assert ACTIVITY.hk not in plan[plan.rindex("Exchange") :]


def test_load_is_not_reshuffled_for_history_join(extracts, vault, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with stage(ACTIVITY, extracts[ACTIVITY.raw], extracts.as_of).shared(
        NUM_EVENTS
    ) as load:
        for table in get_entity_tables(ACTIVITY):
            stored_df, is_existing = vault[table.name], F.col(ACTIVITY.hk).startswith(
                "00"
            )
            added_df = table.additions(load, NUM_EVENTS, stored_df.filter(is_existing))
            assert sum_plan_metric(added_df) < 4 * NUM_EVENTS
            assert_rows_equal(added_df, stored_df.filter(~is_existing))


def test_prefilter_broadcasts_load_keys_as_compact_filter(vault):
    keys_df = vault[ACTIVITY.hub].select(ACTIVITY.hk)
    filtered_df = prefilter_by_keys(vault[ACTIVITY.link], keys_df, NUM_EVENTS)
    assert (
        0
        < sum_plan_metric(filtered_df, "BroadcastExchange", "numOutputRows")
        < NUM_EVENTS / 30
    )
    assert filtered_df.count() == NUM_EVENTS


def test_stored_versions_join_links_on_binary_keys(vault):
    monthly_df = aggregate_monthly_counters(
        vault, vault.versions(ACTIVITY), vault[ACTIVITY.link]
    )
    assert sum_plan_metric(monthly_df) < 2 * 30 * NUM_EVENTS
    assert collect_sorted_rows(monthly_df, "count(*)", "sum(monday_events)") == [
        (11, NUM_EVENTS)
    ]


def test_append_coalesces_partitions_without_shuffle(spark, target, monkeypatch):
    table = AppendTable(spark, target, "id long")
    df = spark.range(0, 1000, 1, 8)
    write_stats = []
    table.append(df)

    def fake_write(batch, batch_df):
        write_stats.append(
            (
                sum_plan_metric(batch_df),
                batch_df.rdd.getNumPartitions(),
                batch_df.count(),
            )
        )

    monkeypatch.setattr(table, "write", fake_write)
    table.append(df)
    assert write_stats == [(0, 1, 1000)]


def test_catch_up_shares_one_shuffle_across_tables(spark, extracts, vault, monkeypatch):
    shuffle_bytes = []
    original_write = AppendTable.write
    warehouse = StoredWarehouse(spark)

    def spy_write(table, batch, df):
        shuffle_bytes.append(sum_plan_metric(df))
        original_write(table, batch, df)

    monkeypatch.setattr(AppendTable, "write", spy_write)
    catch_up(extracts, warehouse, EVENT_TABLES)
    assert shuffle_bytes == [0, 0, 0]
    for table in EVENT_TABLES:
        assert_rows_equal(warehouse[table], vault[table])


def test_version_count_shuffles_binary_keys(spark, vault):
    tables = {table: vault[table] for table in VAULT_TABLES} | dict.fromkeys(
        FACTS, spark.range(1)
    )
    counts_df = compute_entity_counts(DerivedWarehouse(spark, "", given=tables))
    assert sum_plan_metric(counts_df) < 30 * NUM_EVENTS
    activity_counts_df = counts_df.filter("entity = 'activity'")
    assert collect_sorted_rows(activity_counts_df, "version_count", "orphan_links") == [
        (NUM_EVENTS, NUM_EVENTS // 11)
    ]


@pytest.fixture
def own_shuffles(monkeypatch):
    """Record whether each planned vault table needs its own shuffle of the raw rows."""
    shuffle_flags, original_keyed = [], Staged.keyed

    def spy_keyed(staged):
        shuffle_flags.append(not staged.is_keyed)
        return original_keyed(staged)

    monkeypatch.setattr(Staged, "keyed", spy_keyed)
    return shuffle_flags
