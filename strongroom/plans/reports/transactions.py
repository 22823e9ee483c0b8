"""Transaction reports. Amounts are either converted to VND or grouped by currency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.calendar import year_month
from strongroom.functions.hashing import hash_key
from strongroom.functions.money import currency_code, total, vnd_rate
from strongroom.operators.skew import skew_join
from strongroom.operators.versions import latest_version
from strongroom.plans.base import Warehouse
from strongroom.plans.mart.facts import satellite_with_owners
from strongroom.plans.reports.owners import join_holders
from strongroom.plans.vault.entities import TRANSACTION

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def get_transactions_in_vnd(warehouse: Warehouse) -> DataFrame:
    """Return each transaction's latest version, with ``amount_vnd`` where an FX rate is known."""
    return (
        latest_version(warehouse.versions(TRANSACTION), [TRANSACTION.hk])
        .withColumn("currency_code", currency_code("currency"))
        .withColumn("vnd_rate", vnd_rate("currency_code"))
        .selectExpr("*", "CAST(trans_amount * vnd_rate AS DECIMAL(38,2)) AS amount_vnd")
    )


def _join_date_dimension(
    warehouse: Warehouse, daily_df: DataFrame, *attributes: str
) -> DataFrame:
    """Inner join to the date dimension, broadcast because it has at most a few thousand rows."""
    dim_date_df = warehouse["dim_date"].selectExpr("calendar_date", *attributes)
    return daily_df.join(F.broadcast(dim_date_df), "calendar_date")


def compute_daily_volume(warehouse: Warehouse) -> DataFrame:
    """Aggregate transactions by day, currency and category, with weekend and holiday flags."""
    metrics = {
        "txn_count": F.expr("count(*)"),
        "unpriced_count": F.expr("count_if(trans_amount IS NULL)"),
        "mismatch_count": F.expr("sum(is_lv_mismatch)"),
        "amount_total": total("trans_amount"),
    }
    keys = ["calendar_date", "currency_code", "transaction_category"]
    flags = ["is_weekend", "is_public_holiday"]
    daily_df = (
        get_transactions_in_vnd(warehouse)
        .withColumn("calendar_date", F.expr("date(trans_timestamp)"))
        .withColumnRenamed("trans_lv1", "transaction_category")
        .groupBy(keys)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return _join_date_dimension(warehouse, daily_df, *flags).selectExpr(
        *keys, *flags, *metrics
    )


def compute_weekly_volume(warehouse: Warehouse) -> DataFrame:
    """Compute transaction count, VND total and weekend/holiday count per calendar week.

    ``unpriced_count`` counts transactions excluded from the total due to a missing amount or rate.
    """
    daily_df = (
        get_transactions_in_vnd(warehouse)
        .groupBy(F.expr("date(trans_timestamp) AS calendar_date"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count(amount_vnd) AS priced"),
            total("amount_vnd").alias("amount"),
        )
    )
    attributes = ("year", "week_of_year", "is_weekend", "is_public_holiday")
    return (
        _join_date_dimension(warehouse, daily_df, *attributes)
        .groupBy("year", "week_of_year")
        .agg(
            F.expr("min(calendar_date) AS first_active_date"),
            F.expr("sum(n) AS txn_count"),
            F.expr("sum(n * greatest(is_weekend, is_public_holiday)) AS day_off_count"),
            F.expr("sum(n - priced) AS unpriced_count"),
            total("amount").alias("total_vnd"),
        )
    )


def get_top_counterparties(warehouse: Warehouse, top_n: int = 10) -> DataFrame:
    """Return each month's top banks by amount received, with their share of total outflow."""
    banks_df = (
        get_transactions_in_vnd(warehouse)
        .dropna(subset=["amount_vnd", "trans_timestamp", "fin_inst_id"])
        .groupBy(
            year_month("trans_timestamp").alias("trans_month"),
            F.expr("upper(fin_inst_id) AS fin_inst_id"),
        )
        .agg(F.expr("count(*) AS txn_count"), total("amount_vnd").alias("total_vnd"))
    )
    outflow_df = banks_df.groupBy("trans_month").agg(
        total("total_vnd").alias("outflow")
    )
    rank = "row_number() OVER (PARTITION BY trans_month ORDER BY total_vnd DESC, fin_inst_id)"
    top_banks_df = banks_df.withColumn("month_rank", F.expr(rank)).filter(
        f"month_rank <= {top_n}"
    )
    return top_banks_df.join(outflow_df, "trans_month").selectExpr(
        "trans_month",
        "month_rank",
        "fin_inst_id",
        "txn_count",
        "total_vnd",
        "double(total_vnd) / double(outflow) AS month_share",
    )


def transactions_by_customer(warehouse: Warehouse) -> DataFrame:
    """Return the transaction count and VND total for each ``customer_hk``."""
    return (
        join_holders(warehouse, TRANSACTION, get_transactions_in_vnd(warehouse))
        .groupBy("customer_hk")
        .agg(
            F.expr("count(*) AS txn_count"), total("amount_vnd").alias("txn_total_vnd")
        )
    )


def with_customer_as_of(warehouse: Warehouse) -> DataFrame:
    """Join each transaction fact row to the customer version valid at the transaction time.

    A single as-of join covers all customer versions. Each customer also gets a fallback row for
    timestamps outside every validity range, so exactly one row matches and supplies their ID.
    """
    attributes = (
        "dim_customer_sk AS version_sk, verify_method, staff_flag, current_flag"
    )
    versions_df = (
        warehouse["dim_customer"]
        .filter("customer_id IS NOT NULL")
        .withColumn("customer_hk", hash_key("customer_id"))
        .selectExpr(
            "*", "min(valid_from) OVER (PARTITION BY customer_hk) AS known_from"
        )
        .selectExpr("*", "explode(sequence(0, current_flag)) AS is_outside")
        .selectExpr(
            "customer_hk",
            "customer_id",
            "IF(is_outside = 1, known_from, valid_from) AS valid_from",
            "valid_to",
            f"IF(is_outside = 1, NULL, struct({attributes})) AS version",
        )
    )
    in_range = (
        "coalesce(valid_from <= trans_timestamp AND trans_timestamp < valid_to, false)"
    )
    df = satellite_with_owners(
        warehouse, TRANSACTION, versions_df, f"{in_range} = isnotnull(version)"
    )
    return df.selectExpr(
        "txn_id",
        "customer_id",
        "trans_timestamp",
        "version.*",
        "CASE WHEN customer_id IS NULL THEN 'NO_CUSTOMER' "
        "WHEN trans_timestamp IS NULL THEN 'NO_TIME' "
        "WHEN version IS NULL THEN 'NO_VERSION' ELSE 'MATCHED' END AS match_status",
    )


def estimate_amount_percentiles(warehouse: Warehouse) -> DataFrame:
    """Estimate amount percentiles by currency and category across all stored versions.

    The quantile sketch uses doubles, which lose cent precision for very large amounts. A second
    pass therefore maps each estimate back to an actual decimal amount in its group.
    """
    amounts_df = (
        warehouse[TRANSACTION.satellite]
        .filter("trans_amount IS NOT NULL")
        .select(
            F.struct(
                currency_code("currency").alias("currency_code"),
                F.expr("trans_lv1 AS transaction_category"),
            ).alias("kind"),
            "trans_amount",
        )
    )
    quantiles = ", ".join(map(str, PERCENTILES.values()))
    sketch = f"percentile_approx(double(trans_amount), array({quantiles}), {PERCENTILE_ACCURACY})"
    estimates_df = amounts_df.groupBy("kind").agg(F.expr(f"{sketch} AS estimates"))
    metrics = (
        "count(*) AS row_count",
        *(
            f"min(IF(double(trans_amount) >= estimates[{index}], trans_amount, NULL)) AS {name}"
            for index, name in enumerate(PERCENTILES)
        ),
        "max(trans_amount) AS max_amount",
    )
    agg_df = (
        skew_join(amounts_df, estimates_df, "kind")
        .groupBy("kind")
        .agg(*map(F.expr, metrics))
    )
    return agg_df.selectExpr("kind.*", "* EXCEPT (kind)")
