"""Jobs for the landing zone and the raw layer."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.operators.combine import union_tables
from strongroom.plans.raw.ingest import (
    convert_landing,
    land_sources,
    profile_landed_tables,
)
from strongroom.plans.warehouse import DerivedWarehouse, StoredWarehouse
from strongroom.sources.catalog import EXTRACTS
from strongroom.sources.scratch import new_scratch_folder


def raw_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the typed view of customers; sex codes and birth dates are not yet standardised."""
    return DerivedWarehouse(spark, source_dir).expose("raw_customer")


def raw_deposit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the typed view of month-end deposit account snapshots."""
    return DerivedWarehouse(spark, source_dir).expose("raw_deposit")


def raw_card(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the typed view of cards."""
    return DerivedWarehouse(spark, source_dir).expose("raw_card")


def raw_lending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the typed view of loans; negative amounts and future dates are retained."""
    return DerivedWarehouse(spark, source_dir).expose("raw_lending")


def raw_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the typed view of app events; event timestamps remain strings."""
    return DerivedWarehouse(spark, source_dir).expose("raw_activity")


def raw_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the typed view of transactions; transaction timestamps remain strings."""
    return DerivedWarehouse(spark, source_dir).expose("raw_transaction")
