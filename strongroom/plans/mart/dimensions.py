"""Builders for the six dimension tables."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.calendar import date_id, week_of_year, year_month
from strongroom.functions.hashing import hash_key
from strongroom.functions.literals import flag, sql_list, sql_literal
from strongroom.functions.money import DOMESTIC_CURRENCY, currency_name
from strongroom.operators.combine import union_tables
from strongroom.operators.versions import with_validity_range
from strongroom.plans.base import Warehouse
from strongroom.plans.vault.entities import CARD, CUSTOMER, LOAN, TRANSACTION, Entity

FIRST_DAY = date(2015, 1, 1)
LAST_DAY = date(2030, 12, 31)

# Vietnam's public holidays with a fixed date, as MM-dd.
PUBLIC_HOLIDAYS = ("01-01", "04-30", "05-01", "09-02")

DIM_CUSTOMER_COLUMNS = {
    "dim_customer_sk": "string",
    "customer_id": "string",
    "client_sex": "string",
    "date_of_birth": "date",
    "age": "int",
    **CUSTOMER.attributes,
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "current_flag": "int",
}


def customer_versions(
    warehouse: Warehouse, versions: DataFrame, hub: DataFrame
) -> DataFrame:
    """Add business and surrogate keys, age and ``valid_from`` (load time) to customer versions."""
    business_keys = hub.selectExpr("customer_hk", "customer_number AS customer_id")
    derived_columns = {
        "dim_customer_sk": hash_key("customer_id", "load_ts"),
        "age": F.expr(f"{warehouse.as_of.year} - year(date_of_birth)"),
        "valid_from": F.expr("load_ts"),
    }
    return warehouse.join_by_key(CUSTOMER, versions, business_keys).withColumns(
        derived_columns
    )


def customer_dimension(warehouse: Warehouse) -> DataFrame:
    """Build the SCD Type 2 customer dimension: one row per version, the latest flagged current."""
    versions = customer_versions(
        warehouse, warehouse.versions(CUSTOMER), warehouse[CUSTOMER.hub]
    )
    return with_validity_range(versions, "customer_hk").selectExpr(
        *DIM_CUSTOMER_COLUMNS
    )


def current_customers(warehouse: Warehouse, *attributes: str) -> DataFrame:
    """Return the current ``customer_hk``, ``customer_id``, ``customer_sk`` and ``attributes``.

    The null customer ID is excluded because it would match every record that has no owner.
    """
    current = warehouse["dim_customer"].filter(
        "current_flag = 1 AND customer_id IS NOT NULL"
    )
    return current.withColumn("customer_hk", hash_key("customer_id")).selectExpr(
        "customer_hk", "customer_id", "dim_customer_sk AS customer_sk", *attributes
    )


def date_dimension(warehouse: Warehouse) -> DataFrame:
    """Build the date dimension, with one row per day from ``FIRST_DAY`` to ``LAST_DAY``."""
    date_col = "calendar_date"
    offsets = warehouse.spark.range((LAST_DAY - FIRST_DAY).days + 1, numPartitions=1)
    dates = offsets.selectExpr(
        f"date_add({sql_literal(FIRST_DAY)}, int(id)) AS {date_col}"
    )
    return dates.select(date_id(date_col).alias("date_id"), date_col).withColumns(
        {
            "year": F.year(date_col),
            "quarter": F.quarter(date_col),
            "month": F.month(date_col),
            "month_name": F.date_format(date_col, "MMMM"),
            "week_of_year": week_of_year(date_col),
            "day_of_month": F.day(date_col),
            "day_of_week": F.dayofweek(date_col),
            "day_name": F.date_format(date_col, "EEEE"),
            "is_weekend": flag(f"weekday({date_col}) >= 5"),
            "is_public_holiday": flag(
                f"right(string({date_col}), 5) IN {sql_list(PUBLIC_HOLIDAYS)}"
            ),
            "year_month": year_month(date_col),
            "month_start_date": F.trunc(date_col, "MM"),
            "month_end_date": F.last_day(date_col),
        }
    )


def _build_code_dimension(df: DataFrame, key: str) -> DataFrame:
    """Return distinct rows with a non-null code (first column), keyed by a hash of that code.

    A code that arrives with two names keeps both rows, so data tests can detect the duplicate key.
    """
    code_col = df.columns[0]
    return (
        df.filter(f"{code_col} IS NOT NULL")
        .distinct()
        .select(hash_key(code_col).alias(key), "*")
    )


def _get_observed_values(
    warehouse: Warehouse, entity: Entity, *columns: str
) -> DataFrame:
    """Select ``columns`` from every version of an entity.

    Names are not change-tracked, so the vault only holds those that arrived with a new version.
    """
    return warehouse.versions(entity).selectExpr(*columns)


def currency_dimension(warehouse: Warehouse) -> DataFrame:
    """Build the dimension of currency codes seen on transactions, without normalising them."""
    domestic_literal = sql_literal(DOMESTIC_CURRENCY)
    code_expr = f"coalesce(currency, {domestic_literal}) AS currency_code"
    codes = warehouse.states(TRANSACTION).selectExpr(code_expr)
    return _build_code_dimension(codes, "currency_sk").withColumns(
        {
            "currency_name": currency_name("currency_code"),
            "is_domestic": flag(f"currency_code = {domestic_literal}"),
        }
    )


def institution_dimension(warehouse: Warehouse) -> DataFrame:
    """Build the dimension of counterparty banks seen on transactions."""
    banks = _get_observed_values(warehouse, TRANSACTION, "fin_inst_id", "fin_inst_name")
    return _build_code_dimension(banks, "fin_inst_sk")


def branch_dimension(warehouse: Warehouse) -> DataFrame:
    """Build the dimension of branches seen on cards or loans."""
    branches = (
        _get_observed_values(warehouse, entity, "branch_code", "branch_name")
        for entity in (CARD, LOAN)
    )
    return _build_code_dimension(union_tables(branches), "branch_sk")


def card_subtype_dimension(warehouse: Warehouse) -> DataFrame:
    """Build the dimension of card subtypes in use."""
    return _build_code_dimension(
        warehouse.states(CARD).select("card_subtype"), "card_subtype_sk"
    )


DIMENSIONS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "dim_customer": customer_dimension,
    "dim_date": date_dimension,
    "dim_currency": currency_dimension,
    "dim_fin_inst": institution_dimension,
    "dim_branch": branch_dimension,
    "dim_card_subtype": card_subtype_dimension,
}
