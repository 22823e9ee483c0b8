"""Test reports and audits on hand-calculated cases and check their invariants on sample data."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from strongroom.cli import get_jobs
from tests.support import (
    APR,
    JAN,
    JUL,
    assert_rows_equal,
    collect_sorted_rows,
    write_inputs,
)

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


BANK_TABLES = {
    "base_customer": table(
        "customer_number client_sex date_of_birth",
        ("ann", "female", "19900101"),
        ("bo", "?", "junk"),
    ),
    # Account a is joint and its January balance is corrected. Account c has no matching customer.
    "base_deposit": table(
        "account_id customer_number snapshot_month account_type balance close_date load_ts",
        ("a", "ann", "2024-01-31", "CURRENT", "999", None, APR),
        ("a", "bo", "2024-01-31", "CURRENT", "999", None, APR),
        ("A", "ann", "2024-01-31", "CURRENT", "100", None, JUL),
        ("b", "ann", "2024-01-31", "CURRENT", "-20", "2024-03-01", APR),
        ("a", "ann", "2024-02-29", "CURRENT", "40", None, APR),
        ("c", "nobody", "2024-02-29", None, None, None, APR),
    ),
    "base_card": table(
        "card_id customer_number card_type status issue_date load_ts",
        ("k", "ann", "CREDIT", "active", "2020-05-05", JAN),
        ("k", "ann", "CREDIT", "Blocked", "2020-05-05", APR),
        ("m", "ann", "DEBIT", "lost", "2019-01-01", JAN),
        ("m", "bo", "DEBIT", "lost", "2019-01-01", JAN),
    ),
    # Loan j is joint, p is paid off, u has a null amount and n has a negative amount.
    "base_lending": table(
        "loan_id customer_number loan_amount disbursement_date payoff_date loan_type branch_code",
        ("j", "ann", "300", "2024-10-05", None, "AUTO", "online"),
        ("j", "bo", "300", "2024-10-05", None, "AUTO", "online"),
        ("p", "ann", "50", "2024-10-20", "2024-11-30", "AUTO", "ONLINE"),
        ("s", "ann", "400", "2024-12-31", None, None, None),
        ("u", "bo", None, None, None, None, None),
        ("n", "bo", "-7", "2024-10-01", None, "AUTO", None),
    ),
    # Transaction 1 is corrected and 2 arrives late.
    # Transaction 4 has no exchange rate, 5 no valid amount and 6 no timestamp.
    "base_transaction": table(
        "txn_id trans_amount currency trans_timestamp fin_inst_id load_ts",
        ("1", "9", "USD", "2024-03-30 10:00:00", "x", APR),
        ("1", "2", "usd", "2024-03-30 10:00:00", "x", JUL),
        ("2", "1", "USD", "2024-03-30 23:59:59", "X", JUL),
        ("3", "25450", None, "2024-03-29 08:00:00", "y", APR),
        ("4", "5", "JPY", "2024-05-01 08:00:00", "y", JUL),
        ("5", "-1", "VND", "2024-05-01 09:00:00", "y", JUL),
        ("6", "8", "VND", None, None, JUL),
    ),
    "hourly_transaction": table(
        "customer_number trans_date trans_hour trans_amount trans_no",
        (1, date(2020, 1, 1), 9, Decimal("10"), 4),
        (2, date(2020, 1, 1), 9, Decimal("10"), 3),
        (3, date(2020, 1, 1), 9, Decimal("10"), 0),
    ),
    "monthly_lending": table(
        "customer_number snapshot_month count_of_loan avg_loan_amount",
        (1, date(2020, 1, 31), 2, Decimal("100")),
        (2, date(2020, 1, 31), 1, Decimal("30")),
        (1, date(2020, 2, 29), 1, Decimal("80")),
    ),
}

_PREVIOUS_LOAN_COUNT = (
    "lag(loan_count) OVER (PARTITION BY loan_type, vintage_year ORDER BY month_end)"
)
_RAW_KEY_COUNT = "max(IF(layer = 'raw', key_count, NULL)) OVER (PARTITION BY entity)"

# SQL predicates that must hold for every output row, keyed by job name.
INVARIANTS = {
    "report_card_mix": "card_count = active_count + blocked_count + expired_count"
    " + other_status_count",
    "report_exposure_monthly": "year(month_end) = vintage_year OR month_end = '2015-01-31'"
    f" OR loan_count <= {_PREVIOUS_LOAN_COUNT}",
    "late_arrival_report": "row_count = redelivered_rows + untimed_rows + late_rows + on_time_rows",
    "layer_reconcile": f"(layer = 'fact' OR key_count = {_RAW_KEY_COUNT})"
    " AND (layer <> 'satellite' OR entity IN ('account', 'card') OR negative_count = 0)",
    "value_counts": "abs(sum(row_share) OVER (PARTITION BY table_name, column_name) - 1) < 1e-9",
}


@pytest.fixture(scope="module")
def bank(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("bank"), **BANK_TABLES)


@pytest.mark.parametrize("name", INVARIANTS)
def test_job_invariant_holds_on_edge_cases(spark, source, name):
    assert set(
        collect_sorted_rows(get_jobs()[name](spark, source), INVARIANTS[name])
    ) == {(True,)}


@pytest.mark.parametrize(
    "name", ["report_balance_monthly", "report_card_mix", "fx_convert"]
)
def test_reports_ignore_duplicates_and_late_redelivery(spark, bank, inputs, name):
    late_load = {"load_ts": datetime(2024, 12, 1)}
    tables = {
        t: [*rows, *rows, *({**row, **late_load} for row in rows)]
        for t, rows in BANK_TABLES.items()
    }
    assert_rows_equal(
        get_jobs()[name](spark, inputs(**tables)), get_jobs()[name](spark, bank)
    )
