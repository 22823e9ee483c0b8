"""Deposit reports. Balances are semi-additive: summed across accounts, averaged across months."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.money import exact_sum
from strongroom.operators.versions import latest_version
from strongroom.plans.base import Warehouse
from strongroom.plans.reports.owners import join_holders
from strongroom.plans.vault.entities import ACCOUNT


def get_month_end_balances(warehouse: Warehouse) -> DataFrame:
    """Return the latest version of each account for each snapshot month."""
    snapshots_df = warehouse.versions(ACCOUNT).filter("snapshot_month IS NOT NULL")
    return latest_version(snapshots_df, [ACCOUNT.hk, "snapshot_month"])


def summarise_deposits(warehouse: Warehouse) -> DataFrame:
    """Aggregate account counts and balances by month and account type."""
    return (
        get_month_end_balances(warehouse)
        .groupBy("snapshot_month", "account_type")
        .agg(
            F.expr("count(*) AS account_count"),
            F.expr("sum(is_open) AS open_count"),
            F.expr("sum(is_balance_suspect) AS suspect_count"),
            exact_sum("balance").alias("total_balance"),
            (exact_sum("balance").cast("double") / F.count("balance")).alias(
                "avg_balance"
            ),
        )
    )


def balances_by_customer(warehouse: Warehouse) -> DataFrame:
    """Return the average, minimum and latest total monthly balance per ``customer_hk``."""
    balances_df = get_month_end_balances(warehouse).filter("balance IS NOT NULL")
    monthly_df = (
        join_holders(warehouse, ACCOUNT, balances_df)
        .groupBy("customer_hk", "snapshot_month")
        .agg(exact_sum("balance").alias("total"))
    )
    return monthly_df.groupBy("customer_hk").agg(
        F.expr("count(*) AS month_count"),
        F.expr("double(sum(total)) / count(*) AS avg_monthly_balance"),
        F.expr("min(total) AS min_monthly_balance"),
        F.expr("max(snapshot_month) AS last_month"),
        F.expr("max_by(total, snapshot_month) AS closing_balance"),
    )
