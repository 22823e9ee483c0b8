"""Query plan properties that determine whether the jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from strongroom.cli import get_jobs
from strongroom.operators.combine import BROADCAST_KEYS
from strongroom.operators.expansion import explode_by_count
from strongroom.operators.skew import KeySample, has_hot_key, skew_join
from strongroom.plans.mart.facts import transaction_fact
from strongroom.plans.vault import queries as vault_queries
from strongroom.plans.vault import staging
from strongroom.plans.vault.entities import ACTIVITY, TRANSACTION
from strongroom.plans.vault.loading import read_rows_after_watermark
from strongroom.plans.vault.tables import VAULT_TABLES
from strongroom.plans.warehouse import DerivedWarehouse, StoredWarehouse
from strongroom.sql_specs import get_sql_spec
from tests.support import (
    APR,
    JUL,
    assert_matches_sql,
    get_executed_plan,
    collect_sorted_rows,
)

# Spark's size thresholds, scaled down so that test data behaves like a large table.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


@pytest.fixture
def assume_hot_keys(monkeypatch):
    monkeypatch.setattr(staging, "has_hot_key", lambda df, key: True)
    monkeypatch.setattr(
        DerivedWarehouse, "key_sample", lambda *_: KeySample({"hot": 1000}, 1)
    )


def get_max_partition_share(df):
    """Return the fraction of all rows that are in the largest partition."""
    sizes = [
        n
        for (n,) in collect_sorted_rows(
            df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    return max(sizes) / sum(sizes)


def test_detects_hot_key_with_one_third_of_rows(spark):
    df = spark.range(30_000)
    assert has_hot_key(df, F.expr("IF(id % 3 = 0, NULL, id)"))
    assert not has_hot_key(df, F.expr("id % 5000"))
    assert not has_hot_key(df.filter("id < 0"), F.col("id"))


@pytest.mark.parametrize(
    "table",
    [
        "sat_loan_details",
        "sat_activity_details",
        "dim_customer",
        "fact_transactions",
        "fact_card_snapshot",
        "fact_activity_monthly",
    ],
)
def test_hot_key_plan_matches_sql_spec(spark, source, assume_hot_keys, table):
    assert_matches_sql(
        DerivedWarehouse(spark, source)[table], source, get_sql_spec(table)
    )


def test_hot_key_change_capture_matches_sql_spec(spark, source, assume_hot_keys):
    changes_df = vault_queries.extract_change_capture(spark, source)
    assert_matches_sql(changes_df, source, get_sql_spec("extract_change_capture"))


def test_duplicate_rows_are_preserved_without_partition_skew(spark, inputs, configure):
    configure(LARGE_SCALE_SETTINGS)
    events = [{"event_id": f"e{n}" if n % 3 else "copy"} for n in range(60_000)]
    warehouse = DerivedWarehouse(spark, inputs(base_activity=events))
    satellite_df = warehouse[ACTIVITY.satellite]
    assert (
        satellite_df.count() == 60_000 and get_max_partition_share(satellite_df) < 0.1
    )
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(warehouse[ACTIVITY.hub])
    )


@pytest.fixture
def copied_transactions(inputs):
    """Return a source directory where a third of the transactions are duplicates of one row."""
    rows = [
        {"txn_id": f"t{n}", "customer_number": f"c{n}"} if n % 3 else {"txn_id": "copy"}
        for n in range(30_000)
    ]
    return inputs(base_transaction=rows, base_customer=[{"customer_number": "c1"}])


@pytest.mark.parametrize("is_stored", [False, True])
def test_duplicates_are_collapsed_before_fact_joins(
    spark, copied_transactions, configure, is_stored
):
    warehouse = DerivedWarehouse(spark, copied_transactions)
    if is_stored:
        derived = warehouse
        warehouse = StoredWarehouse(spark)
        tables = (
            TRANSACTION.hub,
            TRANSACTION.link,
            TRANSACTION.satellite,
            "dim_customer",
        )
        warehouse.copy_from(derived, tables)
    configure(LARGE_SCALE_SETTINGS)
    fact_df = transaction_fact(warehouse)
    assert get_max_partition_share(fact_df.filter("txn_id = 'copy'")) < 0.2
    assert_matches_sql(fact_df, copied_transactions, get_sql_spec("fact_transactions"))


@pytest.mark.parametrize(
    "name", ["transactions_customer_as_of", "check_duplicate_keys"]
)
def test_collapsing_duplicates_preserves_row_counts(spark, copied_transactions, name):
    result_df = get_jobs()[name](spark, copied_transactions)
    assert_matches_sql(result_df, copied_transactions, get_sql_spec(name))


def test_skew_join_with_aggregate_splits_hot_key(spark, configure):
    configure(LARGE_SCALE_SETTINGS)
    df = spark.range(0, 90_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    joined_df = skew_join(df, df.groupBy("key").agg(F.min("id").alias("lowest")), "key")
    assert get_max_partition_share(joined_df.filter("id >= lowest")) < 0.1


def test_explode_by_count_distributes_large_count_evenly(spark):
    exploded_df = explode_by_count(
        spark.range(1), "2000000", "n", expected_rows=2_000_000
    )
    assert (
        get_max_partition_share(exploded_df)
        < 1.2 / spark.sparkContext.defaultParallelism
    )


def test_unskewed_events_are_shuffled_once_per_vault_table(spark, source, configure):
    configure(LARGE_SCALE_SETTINGS)
    plan = get_executed_plan(DerivedWarehouse(spark, source)["fact_activity_monthly"])
    assert len(re.findall(r"Exchange hashpartitioning\(activity_hk", plan)) == 2
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python", plan)


def test_incremental_load_uses_predicate_pushdown_and_column_pruning(
    spark, source, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    warehouse = DerivedWarehouse(spark, source)
    pending_df = read_rows_after_watermark(
        warehouse, StoredWarehouse(spark), ACTIVITY, APR
    )
    staged = staging.stage(ACTIVITY, pending_df, warehouse.as_of)
    plan = get_executed_plan(VAULT_TABLES[ACTIVITY.hub].rows(staged))
    assert "GreaterThan(load_ts" in plan
    assert "ReadSchema: struct<event_id:string,load_ts:timestamp_ntz>" in plan


def test_join_fanout_from_rare_null_id_is_spread_across_partitions(
    spark, inputs, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    source = DerivedWarehouse(spark, inputs())
    df = spark.range(1_002_000).selectExpr(
        "IF(id % 501 = 0, NULL, string(id)) AS txn_id",
        "string(id) AS customer_number",
        "CAST(id AS DECIMAL(18,2)) AS trans_amount",
        "TIMESTAMP_NTZ '2024-01-01' AS load_ts",
    )
    overrides = {
        TRANSACTION.raw: source[TRANSACTION.raw].unionByName(
            df, allowMissingColumns=True
        )
    }
    fact_df = DerivedWarehouse(spark, source.source_dir, given=overrides)[
        "fact_transactions"
    ]
    counts_df = fact_df.groupBy(F.spark_partition_id()).agg(
        F.expr("count_if(txn_id IS NULL) AS pairs")
    )
    pair_counts = [n for (n,) in collect_sorted_rows(counts_df, "pairs")]
    assert sum(pair_counts) == 2000**2 and max(pair_counts) < 0.2 * sum(pair_counts)


def test_customer_as_of_lookup_joins_once_and_splits_hot_key(spark, inputs, configure):
    configure({**LARGE_SCALE_SETTINGS, "spark.sql.adaptive.skewJoin.enabled": "false"})
    customers = ("busy", None, "other")
    source_dir = inputs(
        base_transaction=[
            {
                "txn_id": f"t{n}",
                "customer_number": customers[n % 3],
                "trans_timestamp": day,
            }
            for n, day in enumerate(
                ["2024-02-01", "2024-05-01", "2024-08-01", None] * 8000
            )
        ],
        base_customer=[
            {"customer_number": "busy", "sms": sms, "load_ts": load_ts}
            for sms, load_ts in (("N", APR), ("Y", JUL))
        ],
    )
    result_df = get_jobs()["transactions_customer_as_of"](spark, source_dir)
    assert_matches_sql(
        result_df, source_dir, get_sql_spec("transactions_customer_as_of")
    )
    assert get_max_partition_share(result_df.filter("match_status <> ''")) < 0.1
    assert (
        len(
            re.findall(
                r"Join.*\[customer_\w+#\d+.*LeftOuter", get_executed_plan(result_df)
            )
        )
        == 1
    )


@pytest.mark.parametrize("table", ["dim_currency", "dim_card_subtype"])
def test_tracked_code_dimension_shuffles_only_code_columns(spark, source, table):
    plan = get_executed_plan(DerivedWarehouse(spark, source)[table])
    assert plan.count("Exchange") == 1 and "_hk" not in plan


@pytest.mark.parametrize("more_rows", [0, BROADCAST_KEYS], ids=["small", "large"])
def test_load_prunes_raw_partitions_and_prefilters_history_before_shuffle(
    spark, source, configure, more_rows
):
    warehouse = StoredWarehouse(spark)
    warehouse.copy_from(
        DerivedWarehouse(spark, source), ["base_activity", ACTIVITY.hub]
    )
    configure(LARGE_SCALE_SETTINGS)
    load_df = warehouse.delivered(ACTIVITY, JUL, JUL)
    assert load_df.count() and all(
        "part=2024-07-01" in file for file in load_df.inputFiles()
    )

    with staging.stage(ACTIVITY, load_df, warehouse.as_of).shared(
        load_df.count()
    ) as staged:
        row_count = load_df.count() + more_rows
        added_df = VAULT_TABLES[ACTIVITY.hub].additions(
            staged, row_count, warehouse[ACTIVITY.hub]
        )
        assert added_df.collect() == []
        plan = added_df._jdf.queryExecution().executedPlan().toString()
    plan_above_scan = plan[: plan.index("FileScan parquet [activity_hk")]
    assert (
        re.findall(r"Exchange|BroadcastHashJoin.*LeftSemi", plan_above_scan)[-1]
        != "Exchange"
    )
