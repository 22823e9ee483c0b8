"""Data Vault jobs. Rerunning a job on the same target appends only new rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.concurrency import map_concurrently
from strongroom.functions.hashing import checksum, hash_diff, hash_key, row_digest
from strongroom.functions.literals import sql_literal
from strongroom.operators.combine import union_tables
from strongroom.plans.vault.entities import (
    ACCOUNT,
    ACTIVITY,
    CARD,
    CUSTOMER,
    ENTITIES,
    LOAN,
    OWNED_ENTITIES,
    TRANSACTION,
    Entity,
)
from strongroom.plans.vault.history import (
    append_state_changes,
    capture_changes,
    build_point_in_time_table,
)
from strongroom.plans.vault.loading import (
    build_load_report,
    load_vault,
    update_vault_tables,
)
from strongroom.plans.vault.tables import VAULT_TABLES
from strongroom.plans.warehouse import DerivedWarehouse, StoredWarehouse
from strongroom.sources.batch_tables import TARGET_FILE_BYTES, AppendTable

MID_YEAR = datetime(2024, 7, 2)

CARD_STATUS_HISTORY_SCHEMA = (
    "card_hk string, load_ts timestamp_ntz, hash_diff string, status string, version_no int, "
    "previous_status string, is_return int"
)


def _load_satellite(
    spark: SparkSession, source_dir: str, target: str | None, entity: Entity
) -> DataFrame:
    return update_vault_tables(spark, source_dir, target, [entity.satellite])[
        entity.satellite
    ]


def vault_hashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each deposit row's hash keys and ``hash_diff``, for tracing it through the vault."""
    return DerivedWarehouse(spark, source_dir)[ACCOUNT.raw].select(
        "account_id",
        "customer_number",
        "load_ts",
        hash_key("account_id").alias("account_hk"),
        hash_key("customer_number", "account_id").alias("link_hk"),
        hash_key("account_id", "load_ts").alias("version_hk"),
        hash_diff(*ACCOUNT.tracked).alias("hash_diff"),
    )


def vault_hubs(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load the six hubs and return the union of their rows."""
    vault = update_vault_tables(
        spark, source_dir, target, [entity.hub for entity in ENTITIES]
    )
    return union_tables(
        vault[entity.hub].selectExpr(
            f"'{entity.name}' AS entity",
            f"{entity.hk} AS hub_hk",
            f"{entity.key} AS business_key",
            "record_source",
            "load_ts",
        )
        for entity in ENTITIES
    )


def vault_links(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load the five links and return the union of their rows."""
    vault = update_vault_tables(
        spark, source_dir, target, [entity.link for entity in OWNED_ENTITIES]
    )
    return union_tables(
        vault[entity.link].selectExpr(
            f"'{entity.name}' AS entity",
            f"{entity.link}_hk AS link_hk",
            "customer_hk",
            f"{entity.hk} AS entity_hk",
            "record_source",
            "load_ts",
        )
        for entity in OWNED_ENTITIES
    )


def sat_customer_details(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load customer profile history with standardised sex codes and birth dates."""
    return _load_satellite(spark, source_dir, target, CUSTOMER)


def sat_account_details(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load every monthly snapshot of each deposit account, including corrections."""
    return _load_satellite(spark, source_dir, target, ACCOUNT)


def sat_card_details(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load card history."""
    return _load_satellite(spark, source_dir, target, CARD)


def sat_loan_details(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load loan history, with invalid amounts and dates flagged and set to null."""
    return _load_satellite(spark, source_dir, target, LOAN)


def sat_transaction_details(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load cleaned transaction versions with data quality flags."""
    return _load_satellite(spark, source_dir, target, TRANSACTION)


def sat_activity_details(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load app event versions with parsed timestamps and data quality flags."""
    return _load_satellite(spark, source_dir, target, ACTIVITY)


def sat_card_latest_compare(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Append card state changes, including reversions such as a blocked card being reactivated."""
    source = DerivedWarehouse(spark, source_dir)
    path = f"{StoredWarehouse(spark, target).root}/curated/sat_card_latest_compare"
    sink = AppendTable(spark, path, CARD_STATUS_HISTORY_SCHEMA)
    append_state_changes(source, CARD, sink, "status")
    return sink.read()


def vault_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each loan's state as of each load, for audits and reproducible historical reports."""
    return build_point_in_time_table(DerivedWarehouse(spark, source_dir), LOAN).select(
        "snapshot_ts",
        "loan_hk",
        "version_load_ts",
        "hash_diff",
        "loan_amount",
        "payoff_date",
        "versions_known",
    )


def extract_change_capture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capture inserts, updates and deletes from the full customer, card and loan extracts."""
    source = DerivedWarehouse(spark, source_dir)
    entities = (CUSTOMER, CARD, LOAN)
    change_dfs = map_concurrently(
        spark, lambda entity: capture_changes(source, entity), entities
    )
    return union_tables(
        df.selectExpr(f"'{entity.name}' AS entity", "*")
        for entity, df in zip(entities, change_dfs)
    )


def vault_incremental_load(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Apply pending loads to the stored vault and report the rows added per table and load."""
    source = DerivedWarehouse(spark, source_dir)
    vault = StoredWarehouse(spark, target)
    load_vault(source, vault, full_refresh)
    return build_load_report(source, vault)
