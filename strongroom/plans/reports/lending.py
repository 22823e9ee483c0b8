"""Reports on loans and cards."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.hashing import hash_key_or_null
from strongroom.functions.literals import sql_literal
from strongroom.functions.money import total
from strongroom.operators.running import running_totals
from strongroom.operators.skew import skew_join
from strongroom.plans.base import Warehouse
from strongroom.plans.mart.dimensions import FIRST_DAY
from strongroom.plans.mart.facts import current_cards, current_loans
from strongroom.plans.reports.owners import resolve_customer_ids, join_holders
from strongroom.plans.vault.entities import CARD, LOAN
from strongroom.sources.scratch import materialise


def exposure_by_customer(warehouse: Warehouse) -> DataFrame:
    """Return loan counts and the total amount of outstanding loans per ``customer_hk``."""
    return (
        join_holders(warehouse, LOAN, current_loans(warehouse))
        .groupBy("customer_hk")
        .agg(
            F.expr("count(*) AS loan_count"),
            F.expr("sum(is_outstanding) AS outstanding_count"),
            F.expr(
                "count_if(is_outstanding = 1 AND loan_amount IS NULL) AS unpriced_count"
            ),
            total("IF(is_outstanding = 1, loan_amount, NULL)").alias("exposure"),
        )
    )


def rank_borrowers_by_exposure(warehouse: Warehouse) -> DataFrame:
    """Rank borrowers by descending exposure and add the cumulative exposure share, including ties.

    Ranking runs on distinct exposure values, so the many zero-exposure borrowers form one row.
    """
    borrowers_df = materialise(
        resolve_customer_ids(warehouse, exposure_by_customer(warehouse)), "borrowers"
    )
    exposures_df = borrowers_df.groupBy("exposure").agg(
        F.expr("count(*) AS tied"), total("exposure").alias("held")
    )
    ranks_df = running_totals(
        exposures_df, [F.desc("exposure")], {"tied": "tied", "held": "held"}
    )
    ranks_df = ranks_df.selectExpr(
        "exposure",
        "running_tied - tied + 1 AS exposure_rank",
        "try_divide(double(running_held), double(overall_held)) AS cumulative_share",
    )
    return skew_join(borrowers_df, ranks_df, "exposure").selectExpr(
        *borrowers_df.columns, "exposure_rank", "cumulative_share"
    )


def summarise_loan_portfolio(warehouse: Warehouse) -> DataFrame:
    """Aggregate outstanding and paid-off loans by branch and type, counting joint loans once."""
    summary_df = (
        current_loans(warehouse)
        .groupBy("loan_type", F.expr("upper(branch_code) AS branch_code"))
        .agg(
            F.expr("count(*) AS loan_count"),
            F.expr("count_if(is_outstanding = 1) AS outstanding_count"),
            F.expr("count_if(is_outstanding = 0) AS paid_off_count"),
            total("IF(is_outstanding = 1, loan_amount, NULL)").alias(
                "outstanding_amount"
            ),
            total("IF(is_outstanding = 0, loan_amount, NULL)").alias("paid_off_amount"),
            F.expr("avg(days_to_payoff) AS avg_days_to_payoff"),
        )
    )
    return summary_df.select(hash_key_or_null("branch_code").alias("branch_sk"), "*")


def compute_vintage_run_off(warehouse: Warehouse, since: date = FIRST_DAY) -> DataFrame:
    """Aggregate outstanding loans by type and vintage at each month end up to the reporting date.

    Loans outstanding over the same month range are aggregated before the range is exploded.
    """
    first_month = f"trunc({sql_literal(since)}, 'MM')"
    first_incomplete_month = (
        f"trunc({sql_literal(warehouse.as_of + timedelta(days=1))}, 'MM')"
    )
    month_ranges_df = (
        current_loans(warehouse)
        .filter("disbursement_date IS NOT NULL")
        .selectExpr(
            "loan_type",
            "loan_amount",
            "year(disbursement_date) AS vintage_year",
            f"greatest(trunc(disbursement_date, 'MM'), {first_month}) AS from_month",
            f"add_months(least(trunc(payoff_date, 'MM'), {first_incomplete_month}), -1) AS to_month",
        )
        .filter("from_month <= to_month")
        .groupBy("loan_type", "vintage_year", "from_month", "to_month")
        .agg(F.expr("count(*) AS loans"), total("loan_amount").alias("amount"))
    )
    monthly_df = month_ranges_df.selectExpr(
        "*",
        "explode(sequence(0, int(months_between(to_month, from_month)))) AS months_on",
    )
    month_end = F.expr("last_day(add_months(from_month, months_on)) AS month_end")
    return monthly_df.groupBy(month_end, "loan_type", "vintage_year").agg(
        F.expr("sum(loans) AS loan_count"), total("amount").alias("exposure")
    )


def cards_by_customer(warehouse: Warehouse) -> DataFrame:
    """Return card counts by type and status, and the first issue date, per ``customer_hk``."""
    agg_exprs = (
        "count(*) AS card_count",
        "count_if(card_type = 'CREDIT') AS credit_count",
        "count_if(card_type = 'DEBIT') AS debit_count",
        "sum(is_active) AS active_count",
        "sum(is_blocked) AS blocked_count",
        "sum(is_expired) AS expired_count",
        "count_if(is_active + is_blocked + is_expired = 0) AS other_status_count",
        "min(issue_date) AS first_issue_date",
    )
    customer_cards_df = join_holders(warehouse, CARD, current_cards(warehouse))
    return customer_cards_df.groupBy("customer_hk").agg(*map(F.expr, agg_exprs))
