"""Builders for the five fact tables.

Surrogate keys of the code dimensions are hashes of the codes, so facts compute them directly and
join only the customer dimension. This also avoids join fan-out when a branch or bank is renamed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.concurrency import map_concurrently
from strongroom.functions.calendar import date_id
from strongroom.functions.hashing import hash_key, hash_key_or_null
from strongroom.functions.literals import flag, sql_literal
from strongroom.functions.money import DOMESTIC_CURRENCY
from strongroom.operators.expansion import explode_by_count
from strongroom.operators.hash_bytes import hashes_to_binary, hashes_to_hex
from strongroom.operators.skew import (
    skew_join,
    many_to_many_skew_join,
    with_duplicate_counts,
)
from strongroom.operators.versions import latest_version
from strongroom.plans.base import Warehouse
from strongroom.plans.mart.activity import monthly_activity_fact
from strongroom.plans.mart.dimensions import current_customers
from strongroom.plans.vault.entities import ACCOUNT, CARD, LOAN, TRANSACTION, Entity

# Fact tables that grow over time and are partitioned by month.
FACTS_BY_MONTH = ("fact_transactions", "fact_activity_monthly", "fact_account_snapshot")


def _with_owners(
    warehouse: Warehouse,
    entity: Entity,
    df: DataFrame,
    customers: DataFrame | None = None,
    condition: str = "true",
) -> DataFrame:
    """Add the business key and customer columns, returning each row once per linked customer.

    Joins to the current customers by default, or to the rows of ``customers`` that satisfy
    ``condition``. Rows with an unknown customer are kept, with null customer columns. Skewed
    many-to-many keys (such as the null key) and hot customer keys are spread across tasks.
    """
    salts, owners, customers = map_concurrently(
        warehouse.spark,
        lambda fn: fn(),
        (
            lambda: warehouse.sample_customers(entity).salts,
            lambda: warehouse.owners(entity),
            lambda: current_customers(warehouse) if customers is None else customers,
        ),
    )
    if warehouse.key_sample(entity).has_crowd:
        joined = many_to_many_skew_join(df, owners, entity.hk)
    else:
        joined = warehouse.join_by_key(entity, df, owners)
    salts = {
        bytes.fromhex(customer_hk): num_salts
        for customer_hk, num_salts in salts.items()
    }
    join_inputs = hashes_to_binary(joined), hashes_to_binary(customers)
    return hashes_to_hex(
        skew_join(*join_inputs, "customer_hk", "left", salts, condition)
    )


def satellite_with_owners(
    warehouse: Warehouse,
    entity: Entity,
    customers: DataFrame | None = None,
    condition: str = "true",
) -> DataFrame:
    """Join every satellite row, including duplicates, to each of its owners."""
    is_skewed = warehouse.is_skewed(entity)
    versions = with_duplicate_counts(warehouse.versions(entity), is_skewed)
    if not warehouse.key_sample(entity).has_crowd:
        versions = warehouse.by_key(entity, versions)
    joined = _with_owners(warehouse, entity, versions, customers, condition)
    return explode_by_count(joined, "copies", "copy_no") if is_skewed else joined


def transaction_fact(warehouse: Warehouse) -> DataFrame:
    """Build the transaction fact, with one row per stored transaction version and customer.

    Amounts remain in their original currency.
    """
    transactions = satellite_with_owners(warehouse, TRANSACTION)
    key_columns = {
        "date_id": date_id("trans_timestamp"),
        "currency_sk": hash_key(f"coalesce(currency, '{DOMESTIC_CURRENCY}')"),
        "fin_inst_sk": hash_key_or_null("fin_inst_id"),
    }
    return transactions.withColumns(key_columns).selectExpr(
        "transaction_hk AS fact_txn_sk",
        "txn_id",
        "customer_sk",
        "customer_id",
        *key_columns,
        "trans_amount",
        "trans_lv1 AS transaction_category",
        "trans_lv2 AS transaction_subcategory",
        "trans_timestamp",
        "hour(trans_timestamp) AS trans_hour",
        "is_amount_suspect",
        "is_lv_mismatch",
        "is_timestamp_null",
    )


def current_loans(warehouse: Warehouse) -> DataFrame:
    """Return the latest version of each loan, excluding loans whose latest amount is negative."""
    latest = latest_version(
        warehouse.versions(LOAN),
        [LOAN.hk],
        "loan_amount_flag",
        "is_disbursement_date_suspect",
    )
    age_days_expr = f"datediff({sql_literal(warehouse.as_of)}, disbursement_date)"
    return latest.filter("loan_amount_flag <> 'NEGATIVE'").withColumns(
        {
            "is_outstanding": flag("payoff_date IS NULL"),
            "days_to_payoff": F.datediff("payoff_date", "disbursement_date"),
            "days_outstanding": F.expr(
                f"IF(payoff_date IS NULL, {age_days_expr}, NULL)"
            ),
        }
    )


def loan_fact(warehouse: Warehouse) -> DataFrame:
    """Build the loan snapshot fact, with one row per current loan and borrower."""
    loans = _with_owners(warehouse, LOAN, current_loans(warehouse))
    return loans.withColumn("branch_sk", hash_key_or_null("branch_code")).selectExpr(
        "loan_hk AS fact_loan_sk",
        "loan_id",
        "customer_sk",
        "customer_id",
        "branch_sk",
        "loan_type",
        "loan_amount",
        "loan_amount_flag",
        "disbursement_date",
        "is_disbursement_date_suspect",
        "payoff_date",
        "is_outstanding",
        "days_to_payoff",
        "days_outstanding",
    )


def current_cards(warehouse: Warehouse) -> DataFrame:
    """Return the latest version of each card, with status flags and days since issue."""
    return latest_version(warehouse.versions(CARD), [CARD.hk]).withColumns(
        {
            "is_active": flag("status = 'ACTIVE'"),
            "is_blocked": flag("status = 'BLOCKED'"),
            "is_expired": flag("status = 'EXPIRED'"),
            "days_since_issue": F.expr(
                f"datediff({sql_literal(warehouse.as_of)}, issue_date)"
            ),
        }
    )


def card_fact(warehouse: Warehouse) -> DataFrame:
    """Build the card snapshot fact, with one row per card and cardholder."""
    key_columns = {
        "branch_sk": hash_key_or_null("branch_code"),
        "card_subtype_sk": hash_key_or_null("card_subtype"),
    }
    cards = _with_owners(warehouse, CARD, current_cards(warehouse))
    return cards.withColumns(key_columns).selectExpr(
        "card_hk AS fact_card_sk",
        "card_id",
        "customer_sk",
        "customer_id",
        *key_columns,
        "card_type",
        "issue_date",
        "status",
        "is_active",
        "is_blocked",
        "is_expired",
        "days_since_issue",
    )


def account_fact(warehouse: Warehouse) -> DataFrame:
    """Build the account snapshot fact, with one row per stored monthly balance and holder.

    Balances are semi-additive: they can be summed within a month, but not across months.
    """
    key_columns = {
        "fact_account_snapshot_sk": hash_key("account_id", "snapshot_month"),
        "date_id": date_id("snapshot_month"),
    }
    balances = satellite_with_owners(warehouse, ACCOUNT)
    return balances.withColumns(key_columns).selectExpr(
        "fact_account_snapshot_sk",
        "account_id",
        "customer_id",
        "customer_sk",
        "date_id",
        "snapshot_month",
        "account_type",
        "open_date",
        "close_date",
        "is_open",
        "balance",
        "is_balance_suspect",
        "IF(account_type = 'CURRENT', balance, NULL) AS current_account_balance",
        "IF(account_type = 'TERM_DEPOSIT', balance, NULL) AS term_deposit_balance",
    )


FACTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "fact_activity_monthly": monthly_activity_fact,
    "fact_transactions": transaction_fact,
    "fact_account_snapshot": account_fact,
    "fact_loan_snapshot": loan_fact,
    "fact_card_snapshot": card_fact,
}

FACT_BY_ENTITY = {
    "account": "fact_account_snapshot",
    "card": "fact_card_snapshot",
    "loan": "fact_loan_snapshot",
    "transaction": "fact_transactions",
    "activity": "fact_activity_monthly",
}
