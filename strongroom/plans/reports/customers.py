"""Customer-level reports across all products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.concurrency import map_concurrently
from strongroom.functions.literals import sql_literal
from strongroom.functions.money import total
from strongroom.functions.parsing import parse_date
from strongroom.operators.combine import union_tables
from strongroom.operators.components import connected_components
from strongroom.operators.skew import skew_join
from strongroom.plans.base import Warehouse
from strongroom.plans.mart.activity import WEEKDAY_COUNTERS, aggregate_monthly_counters
from strongroom.plans.mart.dimensions import current_customers
from strongroom.plans.mart.facts import current_loans
from strongroom.plans.reports.deposits import balances_by_customer
from strongroom.plans.reports.lending import cards_by_customer, exposure_by_customer
from strongroom.plans.reports.owners import get_customer_ids, join_holders
from strongroom.plans.reports.transactions import transactions_by_customer
from strongroom.plans.vault.entities import ACCOUNT, ACTIVITY, CUSTOMER, LOAN
from strongroom.sources.scratch import materialise

# Customers who share a value in any of these columns belong to the same connected group.
LINKING_COLUMNS = (
    (CUSTOMER.raw, "legal_id"),
    (ACCOUNT.raw, "account_id"),
    (LOAN.raw, "loan_id"),
)

# A sketch of 2^13 hashes is exact up to that many customers, with about 1% error above that.
SKETCH_BITS = 13


def app_use_by_customer(warehouse: Warehouse) -> DataFrame:
    """Return the total app event count and last activity date per ``customer_hk``."""
    monthly_df = aggregate_monthly_counters(
        warehouse, warehouse.versions(ACTIVITY), warehouse[ACTIVITY.link]
    )
    return monthly_df.groupBy("customer_hk").agg(
        F.expr(f"sum({' + '.join(WEEKDAY_COUNTERS)}) AS total_events"),
        F.expr("max(last_activity_date) AS last_activity_date"),
    )


def build_risk_profile(warehouse: Warehouse) -> DataFrame:
    """Build one wide row per customer, aggregating each product first to avoid join fan-out."""
    aggregators = (
        balances_by_customer,
        exposure_by_customer,
        cards_by_customer,
        transactions_by_customer,
        app_use_by_customer,
    )
    profile_df = current_customers(warehouse, "age", "client_create_date")
    for metrics_df in map_concurrently(
        warehouse.spark, lambda aggregate: aggregate(warehouse), aggregators
    ):
        profile_df = profile_df.join(metrics_df, "customer_hk", "left")
    measures = (
        "avg_monthly_balance",
        "closing_balance",
        "exposure",
        "card_count",
        "blocked_count",
        "txn_count",
        "txn_total_vnd",
        "total_events",
    )
    return profile_df.selectExpr(
        "customer_id",
        "age",
        f"datediff({sql_literal(warehouse.as_of)}, client_create_date) AS tenure_days",
        *(f"coalesce({measure}, 0) AS {measure}" for measure in measures),
        "last_activity_date",
    )


def _build_customer_edges(warehouse: Warehouse, customers_df: DataFrame) -> DataFrame:
    """Link customers sharing a value to the lowest-numbered one, giving n edges rather than n^2."""
    identifiers_df = union_tables(
        warehouse[view]
        .filter(f"{column} <> ''")
        .selectExpr(
            "upper(customer_number) AS customer_number",
            f"concat('{column}:', upper({column})) AS shared",
        )
        for view, column in LINKING_COLUMNS
    )
    identifiers_df = skew_join(
        identifiers_df.distinct(), customers_df, "customer_number", "left_semi"
    )
    anchors_df = identifiers_df.groupBy("shared").agg(
        F.expr("min(customer_number) AS anchor"), F.expr("count(*) AS holders")
    )
    edges_df = skew_join(identifiers_df, anchors_df.filter("holders > 1"), "shared")
    return edges_df.select("customer_number", "anchor")


def find_connected_groups(warehouse: Warehouse) -> DataFrame:
    """Assign customers to connected components based on shared legal IDs, accounts and loans."""
    customers_df = get_customer_ids(warehouse).selectExpr(
        "customer_hk", "upper(customer_id) AS customer_number"
    )
    roots_df = connected_components(
        _build_customer_edges(warehouse, customers_df)
    ).toDF("customer_number", "root")
    members_df = customers_df.join(roots_df, "customer_number", "left").selectExpr(
        "customer_hk", "customer_number", "coalesce(root, customer_number) AS group_id"
    )
    members_df = materialise(members_df, "members")

    outstanding_df = join_holders(
        warehouse, LOAN, current_loans(warehouse).filter("is_outstanding = 1")
    )
    member_loans_df = skew_join(outstanding_df, members_df, "customer_hk")
    group_loans_df = member_loans_df.select("group_id", "loan_hk", "loan_amount")
    groups_df = (
        union_tables([members_df, group_loans_df.distinct()], fill=True)
        .groupBy("group_id")
        .agg(
            F.expr("count(customer_number) AS group_size"),
            total("loan_amount").alias("group_exposure"),
        )
    )
    return skew_join(members_df, groups_df, "group_id").selectExpr(
        "customer_number", "group_id", "group_size", "group_exposure"
    )


def estimate_active_customers(warehouse: Warehouse, window_days: int = 30) -> DataFrame:
    """Estimate daily and rolling-window active customers in a single pass over the events.

    The rolling count is a union of daily theta sketches. A sketch depends only on the set of
    customers, so duplicates and row order do not affect the estimates.
    """
    events_df = warehouse[ACTIVITY.raw].select(
        parse_date("activity_timestamp").alias("day"),
        F.upper("customer_number").alias("customer"),
    )
    daily_df = (
        events_df.dropna()
        .groupBy("day")
        .agg(
            F.expr("count(*) AS events"),
            F.theta_sketch_agg(F.xxhash64("customer"), SKETCH_BITS).alias("sketch"),
        )
    )
    exploded_df = daily_df.selectExpr(
        "*", f"explode(sequence(0, {window_days - 1})) AS age"
    )
    return (
        exploded_df.groupBy(F.date_add("day", "age").alias("activity_date"))
        .agg(
            F.expr("max(IF(age = 0, events, NULL)) AS event_count"),
            F.expr(
                "max(IF(age = 0, theta_sketch_estimate(sketch), NULL)) AS daily_customers"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
                f"customers_{window_days}d"
            ),
        )
        .filter("event_count IS NOT NULL")
    )
