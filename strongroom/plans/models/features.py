"""Point-in-time customer features and risk event labels."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.concurrency import map_concurrently
from strongroom.functions.literals import sql_literal
from strongroom.operators.combine import union_tables
from strongroom.operators.loads import load_calendar
from strongroom.plans.base import Warehouse

# Aggregations computed per customer and load, keyed by raw view.
SIGNAL_AGGREGATIONS = {
    "raw_customer": {"profiles": "count(*)"},
    "raw_deposit": {
        "accounts": "count(DISTINCT upper(account_id))",
        "balances": "count(*)",
        "current_balances": "count_if(account_type = 'CURRENT')",
        "overdrafts": "count_if(balance < 0)",
        "positive_balances": "count_if(balance > 0)",
        "log_balances": "sum(ln(1 + greatest(balance, 0)))",
    },
    "raw_card": {
        "cards": "count(DISTINCT upper(card_id))",
        "blocks": "count_if(upper(status) = 'BLOCKED')",
    },
    "raw_lending": {
        "open_loans": "count(DISTINCT IF(payoff_date IS NULL, upper(loan_id), NULL))"
    },
    "raw_transaction": {"transactions": "count(*)"},
    "raw_activity": {"events": "count(*)"},
}

# Products are counted once per load and averaged over loads, so features stay comparable
# regardless of the number of loads or how many months each load covers.
FEATURES = {
    "was_overdrawn": "sign(overdrafts)",
    "overdraft_share": "overdrafts / greatest(balances, 1)",
    "was_blocked": "sign(blocks)",
    "has_deposits": "sign(positive_balances)",
    "typical_balance": "log_balances / greatest(positive_balances, 1)",
    "accounts_held": "ln(1 + accounts / loads)",
    "current_account_share": "current_balances / greatest(balances, 1)",
    "cards_held": "ln(1 + cards / loads)",
    "loans_held": "ln(1 + open_loans / loads)",
    "transaction_rate": "ln(1 + transactions / loads)",
    "event_rate": "ln(1 + events / loads)",
}

_SIGNAL_NAMES = [name for signals in SIGNAL_AGGREGATIONS.values() for name in signals]
_FEATURE_COLUMNS = [f"double({expr}) AS {name}" for name, expr in FEATURES.items()]
_RISK_EVENT_CONDITION = "overdrafts + blocks > 0"


def aggregate_customer_signals(warehouse: Warehouse) -> DataFrame:
    """Aggregate signals per customer, load and raw view, so one scan supports any cutoff."""

    def aggregate_view(view: str) -> DataFrame:
        customer_key = F.expr("upper(customer_number) AS customer_number")
        aggregates = (
            F.expr(f"{expr} AS {name}")
            for name, expr in SIGNAL_AGGREGATIONS[view].items()
        )
        return warehouse[view].groupBy(customer_key, "load_ts").agg(*aggregates)

    return union_tables(
        map_concurrently(warehouse.spark, aggregate_view, SIGNAL_AGGREGATIONS),
        fill=True,
    ).fillna(0)


def build_labelled_examples(signals: DataFrame, cutoff: datetime) -> DataFrame:
    """Return one row per customer known before ``cutoff``, with ``FEATURES`` from earlier loads.

    ``label`` is 1 if any load at or after ``cutoff`` contains an overdraft or a blocked card.
    """
    before_cutoff = f"load_ts < {sql_literal(cutoff)}"
    customer_totals = signals.groupBy("customer_number").agg(
        F.expr(f"count_if({before_cutoff} AND profiles > 0) AS loads"),
        F.expr(
            f"int(bool_or(NOT {before_cutoff} AND {_RISK_EVENT_CONDITION})) AS label"
        ),
        *(
            F.expr(f"sum(IF({before_cutoff}, {name}, 0)) AS {name}")
            for name in _SIGNAL_NAMES
        ),
    )
    known_customers = customer_totals.filter(
        "customer_number IS NOT NULL AND loads > 0"
    )
    return known_customers.selectExpr("customer_number", "label", *_FEATURE_COLUMNS)


def build_feature_snapshots(signals: DataFrame) -> DataFrame:
    """Compute each known customer's ``FEATURES`` as of each load, in one pass of running sums.

    ``label`` is 1 if the load at ``next_load_ts`` has a risk event, and null for the latest load.
    """
    calendar = load_calendar(signals)
    load_totals = (
        signals.filter("customer_number IS NOT NULL")
        .join(calendar, "load_ts")
        .groupBy("customer_number", "load_no", "last_load_no")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in _SIGNAL_NAMES))
    )
    window = "OVER (PARTITION BY customer_number ORDER BY load_no)"
    running_totals = load_totals.selectExpr(
        "customer_number",
        "load_no",
        f"count_if(profiles > 0) {window} AS loads",
        *(f"sum({name}) {window} AS {name}" for name in _SIGNAL_NAMES),
        f"coalesce(lead(load_no) {window} - 1, last_load_no) AS unchanged_until",
        f"lead({_RISK_EVENT_CONDITION}, 1, false) {window} AS trouble_follows",
    )
    effective_loads = F.expr("explode(sequence(load_no, unchanged_until))")
    label = "IF(next_load_ts IS NULL, NULL, int(trouble_follows AND load_no = unchanged_until))"
    return (
        running_totals.filter("loads > 0")
        .withColumn("load_no", effective_loads)
        .join(calendar, "load_no")
        .selectExpr(
            "customer_number",
            "load_ts",
            "next_load_ts",
            f"{label} AS label",
            *_FEATURE_COLUMNS,
        )
    )
