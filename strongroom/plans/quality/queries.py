"""Data tests and audits, run on a folder of extracts or on the root of a stored warehouse."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strongroom.concurrency import map_concurrently
from strongroom.operators.combine import union_tables
from strongroom.plans.quality import audits, declared
from strongroom.plans.vault.loading import refresh_vault
from strongroom.plans.warehouse import DerivedWarehouse, StoredWarehouse, open_warehouse
from strongroom.sources.catalog import EXTRACTS


def check_orphan_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """List customer numbers referenced by other tables but missing from the customer master."""
    return audits.find_orphan_customers(open_warehouse(spark, source_dir))


def check_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify duplicate transaction and event IDs as repeats, corrections or collisions."""
    warehouse = open_warehouse(spark, source_dir)
    return union_tables(
        audits.find_duplicate_keys(warehouse, entity)
        for entity, _ in audits.EVENT_TIME_COLUMNS
    )


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every typed raw column."""
    return audits.profile_raw_columns(open_warehouse(spark, source_dir))


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the values of coded columns, to confirm that cleaning leaves only expected codes."""
    return audits.compute_code_frequencies(open_warehouse(spark, source_dir))


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track how often each cleaning rule fires per load, to detect declining source quality."""
    return audits.compute_cleaning_rates(open_warehouse(spark, source_dir))


def birth_date_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show how each distinct raw birth date string is parsed."""
    return audits.audit_birth_date_parsing(open_warehouse(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count late-arriving and redelivered events and transactions per load."""
    warehouse = open_warehouse(spark, source_dir)
    return union_tables(
        audits.classify_arrivals(warehouse, *spec) for spec in audits.EVENT_TIME_COLUMNS
    )


def layer_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile counts and control totals across layers to detect dropped or duplicated rows."""
    return audits.compute_layer_totals(open_warehouse(spark, source_dir))
