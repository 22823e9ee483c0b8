"""Jobs that build and update the star schema."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.plans.mart.incremental import (
    CurrentTransactions,
    CustomerHistory,
    MonthlyActivity,
)
from strongroom.plans.vault.entities import ACTIVITY, CUSTOMER, TRANSACTION
from strongroom.plans.vault.loading import refresh_vault, update_vault_tables
from strongroom.plans.warehouse import MART_TABLES, DerivedWarehouse, StoredWarehouse


def _rebuild_table(
    spark: SparkSession, source_dir: str, target: str | None, table: str
) -> DataFrame:
    """Rebuild a table from the source extracts, overwrite the stored copy and return it."""
    warehouse = StoredWarehouse(spark, target)
    warehouse.replace(table, DerivedWarehouse(spark, source_dir)[table])
    return warehouse[table]


def dim_customer(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension, with one row and validity range per version."""
    return _rebuild_table(spark, source_dir, target, "dim_customer")


def dim_currency(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the dimension of currency codes seen on transactions."""
    return _rebuild_table(spark, source_dir, target, "dim_currency")


def dim_fin_inst(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the dimension of counterparty banks seen on transactions."""
    return _rebuild_table(spark, source_dir, target, "dim_fin_inst")


def dim_branch(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the dimension of branches seen on cards or loans."""
    return _rebuild_table(spark, source_dir, target, "dim_branch")


def dim_card_subtype(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the card subtype dimension."""
    return _rebuild_table(spark, source_dir, target, "dim_card_subtype")


def fact_transactions(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the transaction fact with its dimension keys and data quality flags."""
    return _rebuild_table(spark, source_dir, target, "fact_transactions")


def fact_activity_monthly(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild monthly app usage per customer: events, active days and the busiest weekday."""
    return _rebuild_table(spark, source_dir, target, "fact_activity_monthly")


def fact_loan_snapshot(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the snapshot of each loan's latest state, with its borrowers and durations."""
    return _rebuild_table(spark, source_dir, target, "fact_loan_snapshot")


def fact_card_snapshot(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the snapshot of each card's latest state, with its holders and status flags."""
    return _rebuild_table(spark, source_dir, target, "fact_card_snapshot")


def fact_account_snapshot(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the snapshot of deposit balances per account and month, split by account type."""
    return _rebuild_table(spark, source_dir, target, "fact_account_snapshot")


def dim_customer_merge(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Merge each new load into the stored customer dimension and return its version history."""
    vault = update_vault_tables(
        spark, source_dir, target, [CUSTOMER.hub, CUSTOMER.satellite]
    )
    dimension = CustomerHistory(spark, vault.root).catch_up(vault)
    return dimension.selectExpr(
        "dim_customer_sk",
        "customer_id",
        "hash_diff",
        "version_no",
        "valid_from",
        "valid_to",
        "current_flag",
    )


def fact_transactions_upsert(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each new load into a stored table that has one row per transaction."""
    vault = update_vault_tables(
        spark, source_dir, target, [TRANSACTION.hub, TRANSACTION.satellite]
    )
    return CurrentTransactions(spark, vault.root).catch_up(vault)
