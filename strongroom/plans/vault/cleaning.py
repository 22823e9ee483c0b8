"""Data cleaning rules for the satellites.

Each function returns the columns to replace or add. All expressions read the raw values, so flags
reflect the source data even when the value itself is set to null. No rule drops rows.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.functions.literals import flag, sql_list, sql_literal
from strongroom.functions.parsing import parse_birth_date, parse_timestamp

# Source values for each sex code in the customer master. Any other value maps to U.
SEX_SPELLINGS = {"M": ("M", "Male", "male", "1"), "F": ("F", "Female", "female", "2")}

# Conflicting (transaction category, subcategory prefix) pairs.
CATEGORY_CONFLICTS = (
    ("PAYMENT", "TRANSFER"),
    ("TRANSFER", "PAYMENT"),
    ("WITHDRAWAL", "DEPOSIT"),
)


def customer_rules(as_of: date) -> dict[str, Column]:
    """Standardise sex codes and parse birth dates."""
    when_clauses = " ".join(
        f"WHEN client_sex IN {sql_list(spellings)} THEN '{code}'"
        for code, spellings in SEX_SPELLINGS.items()
    )
    return {
        "client_sex": F.expr(f"CASE {when_clauses} ELSE 'U' END"),
        "date_of_birth": parse_birth_date("date_of_birth"),
    }


def account_rules(as_of: date) -> dict[str, Column]:
    """Flag open accounts and non-positive balances, keeping the balances as they may be valid."""
    return {
        "is_balance_suspect": flag("balance <= 0"),
        "is_open": flag("close_date IS NULL"),
    }


def card_rules(as_of: date) -> dict[str, Column]:
    """Normalise the case-insensitive card status to upper case."""
    return {"status": F.upper("status")}


def loan_rules(as_of: date) -> dict[str, Column]:
    """Flag and null out negative loan amounts and disbursement dates after the reporting date."""
    in_future = f"disbursement_date > {sql_literal(as_of)}"
    return {
        "loan_amount": F.expr("IF(loan_amount < 0, NULL, loan_amount)"),
        "loan_amount_flag": F.expr(
            "CASE WHEN loan_amount >= 0 THEN 'VALID' WHEN loan_amount < 0 THEN 'NEGATIVE' "
            "ELSE 'NULL_SOURCE' END"
        ),
        "disbursement_date": F.expr(f"IF({in_future}, NULL, disbursement_date)"),
        "is_disbursement_date_suspect": flag(in_future),
    }


def transaction_rules(as_of: date) -> dict[str, Column]:
    """Normalise categories and timestamps, null out non-positive amounts and add quality flags."""
    mismatch_condition = " OR ".join(
        f"upper(trans_lv1) = '{category}' AND startswith(upper(trans_lv2), '{prefix}')"
        for category, prefix in CATEGORY_CONFLICTS
    )
    return {
        "trans_lv1": F.upper("trans_lv1"),
        "trans_lv2": F.upper("trans_lv2"),
        "is_lv_mismatch": flag(mismatch_condition),
        "trans_amount": F.expr("IF(trans_amount > 0, trans_amount, NULL)"),
        "is_amount_suspect": flag("trans_amount <= 0"),
        "trans_timestamp": parse_timestamp("trans_timestamp"),
        "is_timestamp_null": flag("trans_timestamp IS NULL"),
    }


def activity_rules(as_of: date) -> dict[str, Column]:
    """Parse timestamps and separately flag null names, null timestamps and parse failures."""
    ts = parse_timestamp("activity_timestamp")
    return {
        "is_activity_name_null": flag("activity_name IS NULL"),
        "activity_timestamp": ts,
        "is_timestamp_null": flag("activity_timestamp IS NULL"),
        "is_timestamp_unparseable": (
            F.isnotnull("activity_timestamp") & ts.isNull()
        ).cast("int"),
    }
