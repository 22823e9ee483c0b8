"""Monthly app activity per customer.

Each month is stored as mergeable counters: events per weekday, internal transfers, and a bitmap of
active days. As a result, even the most active customer is partially aggregated before the shuffle,
distinct days and the peak weekday need no second pass, and late-arriving events can be merged into
a stored month without rereading its earlier events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.calendar import WEEKDAY_NAMES, date_id, year_month
from strongroom.functions.hashing import hash_key
from strongroom.operators.hash_bytes import hashes_to_binary, hashes_to_hex
from strongroom.plans.base import Warehouse
from strongroom.plans.mart.dimensions import current_customers
from strongroom.plans.vault.entities import ACTIVITY

INTERNAL_TRANSFER = "TRANSFER_INTERNAL_ACCOUNT"

WEEKDAY_COUNTERS = tuple(f"{weekday.lower()}_events" for weekday in WEEKDAY_NAMES)
MONTH_KEY = ["customer_hk", "month_start"]

# Maps each monthly counter to the aggregate function that merges its values.
COUNTERS = {
    **dict.fromkeys(WEEKDAY_COUNTERS, "sum"),
    "transfer_internal_count": "sum",
    "day_bits": "bit_or",
    "first_activity_date": "min",
    "last_activity_date": "max",
}

FACT_ACTIVITY_COLUMNS = {
    "fact_activity_monthly_sk": "string",
    "customer_id": "string",
    "customer_sk": "string",
    "date_id": "int",
    "activity_month": "string",
    "total_events": "bigint",
    "active_days": "bigint",
    "first_activity_date": "date",
    "last_activity_date": "date",
    "transfer_internal_count": "bigint",
    "peak_weekday": "string",
    "peak_weekday_count": "bigint",
    "avg_events_per_active_day": "double",
}


def counter_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge any number of counter rows into one."""
    return [
        F.expr(f"{agg_func}({counter}) AS {counter}")
        for counter, agg_func in COUNTERS.items()
    ]


def aggregate_monthly_counters(
    warehouse: Warehouse, versions: DataFrame, links: DataFrame
) -> DataFrame:
    """Aggregate event versions with a non-null name and timestamp by linked customer and month.

    Versions are pre-aggregated by month before the join to the links. An id shared by many events and
    customers, such as the null id, then yields months x customers rows instead of events x customers.
    """
    events = versions.selectExpr(
        "activity_hk",
        "copies",
        "date(activity_timestamp) AS day",
        f"activity_name = '{INTERNAL_TRANSFER}' AS is_transfer",
    ).dropna()
    counters = warehouse.by_key(ACTIVITY, events).selectExpr(
        "activity_hk",
        "trunc(day, 'MM') AS month_start",
        *(
            f"IF(dayofweek(day) = {day_of_week}, copies, 0) AS {counter}"
            for day_of_week, counter in enumerate(WEEKDAY_COUNTERS, start=1)
        ),
        "IF(is_transfer, copies, 0) AS transfer_internal_count",
        "shiftleft(1L, day(day)) AS day_bits",
        "day AS first_activity_date",
        "day AS last_activity_date",
    )
    monthly_counters = counters.groupBy("activity_hk", "month_start").agg(
        *counter_merge_aggregates()
    )
    customer_links = warehouse.by_key(
        ACTIVITY, links.selectExpr("activity_hk", "customer_hk")
    )
    joined = warehouse.join_by_key(ACTIVITY, monthly_counters, customer_links)
    return hashes_to_hex(
        hashes_to_binary(joined).groupBy(MONTH_KEY).agg(*counter_merge_aggregates())
    )


def with_measures(monthly_counters: DataFrame) -> DataFrame:
    """Add the fact table's keys and measures to counter rows that include ``customer_id``."""
    total_events = " + ".join(WEEKDAY_COUNTERS)
    peak_count = f"greatest({', '.join(WEEKDAY_COUNTERS)})"
    weekday_cases = " ".join(
        f"WHEN {counter} THEN '{weekday}'"
        for counter, weekday in zip(WEEKDAY_COUNTERS, WEEKDAY_NAMES)
    )
    return monthly_counters.withColumn(
        "activity_month", year_month("month_start")
    ).withColumns(
        {
            "fact_activity_monthly_sk": hash_key("customer_id", "activity_month"),
            "date_id": date_id("month_start"),
            "total_events": F.expr(total_events),
            "active_days": F.expr("bigint(bit_count(day_bits))"),
            "peak_weekday": F.expr(f"CASE {peak_count} {weekday_cases} END"),
            "peak_weekday_count": F.expr(peak_count),
            "avg_events_per_active_day": F.expr(
                f"({total_events}) / bit_count(day_bits)"
            ),
        }
    )


def monthly_activity_fact(warehouse: Warehouse) -> DataFrame:
    """Build the monthly activity fact table: one row per known customer and month with app activity."""
    monthly_counters = aggregate_monthly_counters(
        warehouse, warehouse.versions(ACTIVITY), warehouse[ACTIVITY.link]
    )
    customer_months = monthly_counters.join(current_customers(warehouse), "customer_hk")
    return with_measures(customer_months).selectExpr(*FACT_ACTIVITY_COLUMNS)
