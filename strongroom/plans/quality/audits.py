"""Diagnostic audits that give the detail behind data test failure counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.concurrency import map_concurrently
from strongroom.functions.hashing import NULL_SENTINEL, hash_key, key_text
from strongroom.functions.literals import sql_list
from strongroom.functions.money import total
from strongroom.functions.parsing import (
    detect_birth_date_format,
    parse_birth_date,
    parse_date,
)
from strongroom.operators.combine import union_tables
from strongroom.operators.loads import load_calendar
from strongroom.operators.profiling import profile, summarise_tables
from strongroom.operators.skew import has_hot_key, skew_join, with_duplicate_counts
from strongroom.plans.base import Warehouse
from strongroom.plans.mart.facts import FACT_BY_ENTITY
from strongroom.plans.quality.declared import CARD_STATUSES
from strongroom.plans.raw.views import RAW_VIEWS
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

# Event entities and their event-time columns.
EVENT_TIME_COLUMNS = (
    (TRANSACTION, "trans_timestamp"),
    (ACTIVITY, "activity_timestamp"),
)

# Entities reconciled across layers, and the amount column used for each control total.
CONTROL_TOTAL_COLUMNS = (
    (ACCOUNT, "balance"),
    (CARD, None),
    (LOAN, "loan_amount"),
    (TRANSACTION, "trans_amount"),
)

CODED_COLUMNS = (
    (CUSTOMER.raw, "client_sex"),
    (CUSTOMER.satellite, "client_sex"),
    (CARD.raw, "status"),
    (CARD.satellite, "status"),
    (ACCOUNT.raw, "account_type"),
    (LOAN.raw, "loan_type"),
    (LOAN.satellite, "loan_amount_flag"),
)


def _build_flag_conditions(*flags: str) -> dict[str, str]:
    return {flag: f"{flag} = 1" for flag in flags}


# Per entity, the SQL predicates that identify cleaned rows flagged by each cleaning rule.
CLEANING_RULE_CONDITIONS = {
    "customer": {
        "sex_unknown": "client_sex = 'U'",
        "birth_date_null": "date_of_birth IS NULL",
    },
    "account": _build_flag_conditions("is_balance_suspect"),
    "card": {
        "status_unexpected": f"status IS NULL OR status NOT IN {sql_list(CARD_STATUSES)}"
    },
    "loan": {
        "amount_null_source": "loan_amount_flag = 'NULL_SOURCE'",
        "amount_negative": "loan_amount_flag = 'NEGATIVE'",
        **_build_flag_conditions("is_disbursement_date_suspect"),
    },
    "transaction": _build_flag_conditions(
        "is_amount_suspect", "is_timestamp_null", "is_lv_mismatch"
    ),
    "activity": _build_flag_conditions(
        "is_activity_name_null", "is_timestamp_null", "is_timestamp_unparseable"
    ),
}


def find_orphan_customers(warehouse: Warehouse) -> DataFrame:
    """Find customer numbers referenced by products or events but missing from the customer hub.

    Links store only the hash of the customer number, so link counts come from the raw views.
    """
    references_df = union_tables(
        warehouse[entity.raw].select(
            F.expr(f"'{entity.name}' AS entity"),
            key_text(CUSTOMER.key).alias("customer_text"),
            key_text(entity.key).alias("entity_text"),
            "load_ts",
        )
        for entity in OWNED_ENTITIES
    )
    links_df = references_df.groupBy("entity", "customer_text", "entity_text").agg(
        F.expr("min(load_ts) AS load_ts")
    )
    customers_df = links_df.groupBy("entity", "customer_text").agg(
        F.expr("count(*) AS link_count"),
        F.expr("min(load_ts) AS first_load_ts"),
        F.expr("max(load_ts) AS last_load_ts"),
    )
    return (
        customers_df.withColumn("customer_hk", hash_key("customer_text"))
        .join(warehouse[CUSTOMER.hub], "customer_hk", "left_anti")
        .selectExpr(
            "entity",
            "customer_hk",
            f"nullif(customer_text, '{NULL_SENTINEL}') AS customer_number",
            "link_count",
            "first_load_ts",
            "last_load_ts",
        )
    )


def find_duplicate_keys(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Classify duplicate business keys as ``REPEAT``, ``CORRECTION`` or ``COLLISION``.

    Keys are counted first, so only the few rows with duplicate keys are cleaned and hashed.
    """
    raw_df = warehouse[entity.raw].selectExpr(
        "*", f"upper({entity.key}) AS business_key"
    )
    duplicate_keys_df = raw_df.groupBy("business_key").count().filter("count > 1")
    raw_df = with_duplicate_counts(
        raw_df, combine=has_hot_key(raw_df, raw_df["business_key"])
    )
    duplicates_df = skew_join(raw_df, duplicate_keys_df, "business_key", "left_semi")
    hashed_df = entity.with_hashes(entity.clean(duplicates_df, warehouse.as_of))
    counts_df = hashed_df.groupBy(F.col(entity.hk).alias("hub_hk"), "business_key").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("count(DISTINCT load_ts) AS load_count"),
        F.expr("count(DISTINCT hash_diff) AS version_count"),
        F.expr("count(DISTINCT load_ts, hash_diff) AS deliveries"),
    )
    return counts_df.selectExpr(
        f"'{entity.name}' AS entity",
        "* EXCEPT (deliveries)",
        "CASE WHEN version_count = 1 THEN 'REPEAT' WHEN deliveries > load_count THEN 'COLLISION' "
        "ELSE 'CORRECTION' END AS duplicate_kind",
    )


def profile_raw_columns(warehouse: Warehouse) -> DataFrame:
    """Profile each typed raw column: nulls, distinct values, range and implausible values."""
    return union_tables(
        profile(warehouse[view], extract.columns, warehouse.as_of).selectExpr(
            f"'{view}' AS table_name", "* EXCEPT (char_total)"
        )
        for view, extract in RAW_VIEWS.items()
    )


def compute_code_frequencies(warehouse: Warehouse) -> DataFrame:
    """Compute value frequencies for the coded columns, before and after cleaning."""
    values_df = union_tables(
        warehouse[table].selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS column_value",
        )
        for table, column in CODED_COLUMNS
    )
    group_keys = ["table_name", "column_name"]
    counts_df = values_df.groupBy(*group_keys, "column_value").agg(
        F.expr("count(*) AS row_count")
    )
    totals_df = counts_df.groupBy(group_keys).agg(
        F.expr("sum(row_count) AS table_rows")
    )
    return counts_df.join(F.broadcast(totals_df), group_keys).selectExpr(
        "* EXCEPT (table_rows)", "row_count / table_rows AS row_share"
    )


def compute_cleaning_rates(warehouse: Warehouse) -> DataFrame:
    """Compute the share of new satellite rows flagged by each cleaning rule in each load."""

    def compute_entity_rates(entity: Entity) -> DataFrame:
        rule_structs = ", ".join(
            f"struct('{rule}' AS rule_name, sum(IF({condition}, copies, 0)) AS rows_flagged)"
            for rule, condition in CLEANING_RULE_CONDITIONS[entity.name].items()
        )
        loads_df = (
            warehouse.versions(entity)
            .groupBy("load_ts")
            .agg(
                F.expr("sum(copies) AS rows_checked"),
                F.expr(f"array({rule_structs}) AS rules"),
            )
        )
        return loads_df.selectExpr(
            "load_ts", "rows_checked", "inline(rules)"
        ).selectExpr(
            f"'{entity.satellite}' AS table_name",
            "rule_name",
            "load_ts",
            "rows_checked",
            "rows_flagged",
            "rows_flagged / rows_checked AS flagged_share",
        )

    return union_tables(
        map_concurrently(warehouse.spark, compute_entity_rates, ENTITIES)
    )


def audit_birth_date_parsing(warehouse: Warehouse) -> DataFrame:
    """Return each distinct raw birth date with its detected format, parsed date and row count."""
    raw_dates_df = (
        warehouse[CUSTOMER.raw]
        .groupBy(F.expr("date_of_birth AS raw_text"))
        .agg(F.expr("count(*) AS row_count"))
    )
    return raw_dates_df.filter("raw_text IS NOT NULL").select(
        "raw_text",
        detect_birth_date_format("raw_text").alias("date_form"),
        parse_birth_date("raw_text").alias("date_of_birth"),
        "row_count",
    )


def classify_arrivals(
    warehouse: Warehouse, entity: Entity, time_column: str
) -> DataFrame:
    """Count redelivered, untimed, late and on-time rows per load, in that order of precedence.

    A row is late if its event date precedes the date of the previous load, which should have
    included it.
    """
    raw_df = warehouse[entity.raw]
    events_df = raw_df.select(
        F.upper(entity.key).alias("id"), parse_date(time_column).alias("day"), "load_ts"
    )
    lateness_df = events_df.join(load_calendar(raw_df), "load_ts").selectExpr(
        "*",
        "nullif(greatest(datediff(date(previous_load_ts), day), 0), 0) AS days_late",
    )
    id_counts_df = lateness_df.groupBy("id", "load_ts").agg(
        F.expr("count(*) AS n"),
        F.expr("count(day) AS timed"),
        F.expr("count(days_late) AS late"),
        F.expr("max(days_late) AS days_late"),
    )
    is_new = "id IS NULL OR load_ts = min(load_ts) OVER (PARTITION BY id)"
    agg_exprs = (
        "sum(n) AS row_count",
        "sum(IF(is_new, 0, n)) AS redelivered_rows",
        "sum(IF(is_new, n - timed, 0)) AS untimed_rows",
        "sum(IF(is_new, late, 0)) AS late_rows",
        "sum(IF(is_new, timed - late, 0)) AS on_time_rows",
        "max(IF(is_new, days_late, NULL)) AS max_days_late",
    )
    flagged_df = id_counts_df.withColumn("is_new", F.expr(is_new))
    loads_df = flagged_df.groupBy("load_ts").agg(*map(F.expr, agg_exprs))
    return loads_df.selectExpr(f"'{entity.raw}' AS table_name", "*")


def compute_layer_totals(warehouse: Warehouse) -> DataFrame:
    """Compute row counts, key counts and control totals per entity and layer, from raw to fact."""

    def select_layers(
        control_spec: tuple[Entity, str | None],
    ) -> dict[tuple[str, str], DataFrame]:
        entity, amount_column = control_spec
        amount_exprs = [F.col(amount_column).alias("amount")] if amount_column else []
        business_key = key_text(entity.key).alias("key")
        hashed_key = F.col(entity.hk).alias("key")
        tables = {
            "raw": warehouse[entity.raw].select(business_key, *amount_exprs),
            "hub": warehouse[entity.hub].select(hashed_key),
            "link": warehouse[entity.link].select(hashed_key),
            "satellite": warehouse[entity.satellite].select(hashed_key, *amount_exprs),
            "fact": warehouse[FACT_BY_ENTITY[entity.name]].select(
                business_key, *amount_exprs
            ),
        }
        return {(entity.name, layer): df for layer, df in tables.items()}

    entity_tables = map_concurrently(
        warehouse.spark, select_layers, CONTROL_TOTAL_COLUMNS
    )
    entities_with_amount = sql_list(
        entity.name for entity, column in CONTROL_TOTAL_COLUMNS if column
    )
    has_amount = F.expr(
        f"entity IN {entities_with_amount} AND layer NOT IN ('hub', 'link')"
    )
    return summarise_tables(
        ["entity", "layer"],
        {labels: df for tables in entity_tables for labels, df in tables.items()},
        F.expr("count(DISTINCT key) AS key_count"),
        F.when(has_amount, total("amount")).alias("control_total"),
        F.when(has_amount, F.expr("count_if(amount < 0)")).alias("negative_count"),
    )
