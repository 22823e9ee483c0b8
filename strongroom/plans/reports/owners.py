"""Helpers for joining products to the customers who hold them."""

from pyspark.sql import DataFrame

from strongroom.plans.base import Warehouse
from strongroom.plans.vault.entities import CUSTOMER, Entity


def join_holders(warehouse: Warehouse, entity: Entity, df: DataFrame) -> DataFrame:
    """Join rows to each linked ``customer_hk``; joint products count in full for every holder."""
    links_df = warehouse[entity.link].selectExpr(entity.hk, "customer_hk")
    return warehouse.join_by_key(entity, df, links_df)


def get_customer_ids(warehouse: Warehouse) -> DataFrame:
    """Return ``customer_hk`` and ``customer_id`` for known customers, reading only the hub."""
    customers_df = warehouse[CUSTOMER.hub].filter("customer_number IS NOT NULL")
    return customers_df.selectExpr("customer_hk", "customer_number AS customer_id")


def resolve_customer_ids(warehouse: Warehouse, metrics_df: DataFrame) -> DataFrame:
    """Replace ``customer_hk`` with ``customer_id``, dropping unknown and null customers."""
    return (
        get_customer_ids(warehouse).join(metrics_df, "customer_hk").drop("customer_hk")
    )
