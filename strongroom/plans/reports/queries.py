"""Report jobs that run on an extract directory or the root of a stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.plans.reports import customers, deposits, lending, transactions
from strongroom.plans.reports.owners import resolve_customer_ids
from strongroom.plans.warehouse import open_warehouse


def report_balance_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise deposit balances by month and account type."""
    return deposits.summarise_deposits(open_warehouse(spark, source_dir))


def report_average_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's average, minimum and closing deposit balance."""
    warehouse = open_warehouse(spark, source_dir)
    return resolve_customer_ids(warehouse, deposits.balances_by_customer(warehouse))


def report_loan_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank customers by credit exposure and report portfolio concentration."""
    return lending.rank_borrowers_by_exposure(open_warehouse(spark, source_dir))


def report_loan_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the loan portfolio by branch and loan type."""
    return lending.summarise_loan_portfolio(open_warehouse(spark, source_dir))


def report_exposure_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report outstanding loans at each month end to show run-off by vintage."""
    return lending.compute_vintage_run_off(open_warehouse(spark, source_dir))


def report_card_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each customer's cards by type and status."""
    warehouse = open_warehouse(spark, source_dir)
    return resolve_customer_ids(warehouse, lending.cards_by_customer(warehouse))


def fx_convert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert transaction amounts to VND so they can be summed across currencies."""
    return transactions.get_transactions_in_vnd(
        open_warehouse(spark, source_dir)
    ).selectExpr(
        "transaction_hk", "currency_code", "trans_amount", "vnd_rate", "amount_vnd"
    )


def report_transaction_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report daily transaction volume by currency and category."""
    return transactions.compute_daily_volume(open_warehouse(spark, source_dir))


def report_transaction_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report transaction volume in VND by week, as defined in the date dimension."""
    return transactions.compute_weekly_volume(open_warehouse(spark, source_dir))


def report_top_counterparties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each month's top ten counterparty banks by amount received."""
    return transactions.get_top_counterparties(open_warehouse(spark, source_dir))


def transactions_customer_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each transaction to the customer version valid at the transaction time."""
    return transactions.with_customer_as_of(open_warehouse(spark, source_dir))


def approx_amount_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate transaction amount percentiles by currency and category, for setting limits."""
    return transactions.estimate_amount_percentiles(open_warehouse(spark, source_dir))


def customer_risk_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build one row per customer covering deposits, loans, cards, transactions and app usage."""
    return customers.build_risk_profile(open_warehouse(spark, source_dir))


def connected_customer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customers connected by a legal ID, account or loan, with their combined exposure."""
    return customers.find_connected_groups(open_warehouse(spark, source_dir))


def approx_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate daily and rolling 30-day active customer counts."""
    return customers.estimate_active_customers(open_warehouse(spark, source_dir))
