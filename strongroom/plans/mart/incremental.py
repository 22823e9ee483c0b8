"""Mart tables that are updated incrementally from each vault load instead of being rebuilt.

Each load looks up its affected keys and atomically upserts only the changed rows. Existing rows
are scanned for those keys, but are not shuffled or rewritten.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.literals import sql_literal
from strongroom.operators.combine import union_tables, with_keys
from strongroom.operators.hash_bytes import hashes_to_binary, hashes_to_hex
from strongroom.operators.loads import each_load
from strongroom.operators.versions import first_per_key, with_validity_range
from strongroom.plans.base import Warehouse
from strongroom.plans.mart import activity
from strongroom.plans.mart.dimensions import (
    DIM_CUSTOMER_COLUMNS,
    current_customers,
    customer_versions,
)
from strongroom.plans.vault.entities import ACTIVITY, CUSTOMER, TRANSACTION
from strongroom.sources.batch_tables import ChangeTable, format_load_batch_name
from strongroom.sources.inputs import Columns, to_ddl_schema
from strongroom.sources.scratch import materialise


class MaintainedTable(ABC):
    """Base class for a stored table that is updated incrementally from vault loads.

    ``follows`` lists the upstream vault tables, and ``partition_by`` is an optional SQL
    expression for a row's partition value.
    """

    name: str
    columns: Columns
    key: list[str]
    follows: tuple[str, ...]
    partition_by: str | None = None

    def __init__(self, spark: SparkSession, root: str):
        path = f"{root}/mart/{self.name}"
        partition_expr = F.expr(self.partition_by) if self.partition_by else None
        self.stored = ChangeTable(
            spark, path, to_ddl_schema(self.columns), self.key, partition_expr
        )

    @abstractmethod
    def changes(self, vault: Warehouse, load_ts: datetime) -> DataFrame:
        """Return the rows that a load inserts or updates, with their new values."""

    def table(self, vault: Warehouse) -> DataFrame:
        """Return the table as exposed to downstream consumers."""
        return self.stored.read()

    def apply(self, vault: Warehouse, load_timestamps: Iterable[datetime]) -> None:
        """Apply new loads. ``load_timestamps`` must list all vault loads in ascending order."""
        vault.require_finished_loads()
        unmatched_batches = self.stored.history()
        latest_batch = max(unmatched_batches, default="")
        for load_ts in load_timestamps:
            unmatched_batches.discard(format_load_batch_name(load_ts))
            if format_load_batch_name(load_ts) > latest_batch and not unmatched_batches:
                self.stored.upsert(
                    format_load_batch_name(load_ts), self.changes(vault, load_ts)
                )
        if unmatched_batches:
            raise RuntimeError(
                f"{self.name} holds loads that the vault has lost, as after a full refresh or a "
                "withdrawal; move the table away to build it anew"
            )

    def catch_up(self, vault: Warehouse) -> DataFrame:
        """Apply all pending vault loads and return the updated table."""
        upstream_loads = union_tables(
            vault[table].select("load_ts") for table in self.follows
        )
        self.apply(vault, (load_ts for load_ts, _ in each_load(upstream_loads)))
        return self.table(vault)


def _build_key_filter(df: DataFrame, *key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the keys present in ``df``."""
    return partial(with_keys, keys=df.select(*key), key_count=df.count())


class CustomerHistory(MaintainedTable):
    """SCD Type 2 customer dimension, where each new version expires the customer's current row."""

    name = "dim_customer_merge"
    columns = {
        **DIM_CUSTOMER_COLUMNS,
        "customer_hk": "string",
        "hash_diff": "string",
        "version_no": "int",
    }
    key = ["customer_hk", "valid_from"]
    follows = (CUSTOMER.satellite,)

    def changes(self, vault: Warehouse, load_ts: datetime) -> DataFrame:
        incoming = vault.versions(CUSTOMER).filter(f"load_ts = {sql_literal(load_ts)}")
        key_filter = _build_key_filter(incoming, "customer_hk")
        new_versions = customer_versions(
            vault, incoming, key_filter(vault[CUSTOMER.hub])
        )
        current = self.stored.read(choose=key_filter).filter("current_flag = 1")
        combined = current.unionByName(new_versions, allowMissingColumns=True)
        prev_version = (
            "lag(version_no, 1, 0) OVER (PARTITION BY customer_hk ORDER BY valid_from)"
        )
        numbered = combined.withColumn(
            "version_no", F.expr(f"coalesce(version_no, {prev_version} + 1)")
        )
        return with_validity_range(numbered, "customer_hk")


class CurrentTransactions(MaintainedTable):
    """Transaction fact with exactly one row per transaction, fully replaced by each correction."""

    name = "fact_transactions_upsert"
    columns = {
        "transaction_hk": "string",
        "txn_id": "string",
        "hash_diff": "string",
        **{column: TRANSACTION.attributes[column] for column in TRANSACTION.tracked},
        "first_load_ts": "timestamp_ntz",
        "last_load_ts": "timestamp_ntz",
        "update_count": "int",
    }
    key = ["transaction_hk"]
    follows = (TRANSACTION.satellite,)

    def changes(self, vault: Warehouse, load_ts: datetime) -> DataFrame:
        incoming = vault.versions(TRANSACTION).filter(
            f"load_ts = {sql_literal(load_ts)}"
        )
        key_filter = _build_key_filter(incoming, *self.key)
        deduplicated = first_per_key(incoming, self.key, ["hash_diff"]).selectExpr(
            *self.key, "hash_diff", *TRANSACTION.tracked, "load_ts AS last_load_ts"
        )
        hub = key_filter(vault[TRANSACTION.hub])
        existing = self.stored.read(choose=key_filter).select(*self.key, "update_count")
        return (
            deduplicated.join(
                hub.selectExpr(*self.key, "txn_id", "load_ts AS first_load_ts"),
                self.key,
            )
            .join(existing, self.key, "left")
            .withColumn("update_count", F.expr("coalesce(update_count + 1, 0)"))
        )


class MonthlyActivity(MaintainedTable):
    """Monthly activity fact that tracks restatements caused by late-arriving events.

    Mergeable counters are stored for every customer, including those not yet in the dimension.
    The current customer is joined at read time, so customers and events can arrive in any order.
    """

    name = "fact_activity_late_refresh"
    _arrivals = {
        "first_load_ts": "timestamp_ntz",
        "last_load_ts": "timestamp_ntz",
        "restatement_count": "int",
        "late_events": "bigint",
    }
    columns = {
        "customer_hk": "string",
        "month_start": "date",
        **{
            name: activity.FACT_ACTIVITY_COLUMNS.get(name, "bigint")
            for name in activity.COUNTERS
        },
        **_arrivals,
    }
    key = activity.MONTH_KEY
    partition_by = "string(month_start)"
    follows = (ACTIVITY.satellite, ACTIVITY.link)

    def _arrived(self, vault: Warehouse, load_ts: datetime) -> DataFrame:
        """Aggregate counters for the (event version, link) pairs completed by this load.

        Only IDs already in the hub can join to historical rows, and there are few of them.
        """
        ts_literal = sql_literal(load_ts)
        versions = vault.versions(ACTIVITY)
        links = vault[ACTIVITY.link]
        new_versions, new_links, new_ids = (
            df.filter(f"load_ts = {ts_literal}")
            for df in (versions, links, vault[ACTIVITY.hub])
        )
        affected_ids = hashes_to_binary(
            union_tables(df.select(ACTIVITY.hk) for df in (new_versions, new_links))
        )
        old_ids = affected_ids.distinct().join(
            hashes_to_binary(new_ids), ACTIVITY.hk, "left_anti"
        )
        old_ids = materialise(hashes_to_hex(old_ids), "old-events")
        join_pairs = [(new_versions, new_links)]
        if old_count := old_ids.count():
            old_versions, old_links = (
                with_keys(df.filter(f"load_ts < {ts_literal}"), old_ids, old_count)
                for df in (versions, links)
            )
            join_pairs = [
                (new_versions, new_links.unionByName(old_links)),
                (old_versions, new_links),
            ]
        return union_tables(
            activity.aggregate_monthly_counters(vault, *pair) for pair in join_pairs
        ).selectExpr(
            "*",
            f"{ts_literal} AS first_load_ts",
            f"{ts_literal} AS last_load_ts",
            "0 AS restatement_count",
            "0L AS late_events",
        )

    def changes(self, vault: Warehouse, load_ts: datetime) -> DataFrame:
        incoming = materialise(self._arrived(vault, load_ts), "activity")
        affected_months = self.stored.partitions_of(incoming)
        existing = self.stored.read(
            affected_months, _build_key_filter(incoming, *self.key)
        )
        is_restated = "min(first_load_ts) < max(first_load_ts)"
        event_count = " + ".join(activity.WEEKDAY_COUNTERS)
        new_event_count = (
            f"IF(first_load_ts = {sql_literal(load_ts)}, {event_count}, 0)"
        )
        audit_aggregates = (
            "min(first_load_ts) AS first_load_ts",
            "max(last_load_ts) AS last_load_ts",
            f"max(restatement_count) + int({is_restated}) AS restatement_count",
            f"sum(late_events) + IF({is_restated}, sum({new_event_count}), 0) AS late_events",
        )
        grouped = existing.unionByName(incoming).groupBy(self.key)
        return grouped.agg(
            *activity.counter_merge_aggregates(), *map(F.expr, audit_aggregates)
        )

    def table(self, vault: Warehouse) -> DataFrame:
        matched = self.stored.read().join(current_customers(vault), "customer_hk")
        columns = [*activity.FACT_ACTIVITY_COLUMNS, *self._arrivals]
        return activity.with_measures(matched).select(columns)


MAINTAINED_TABLES = (CustomerHistory, CurrentTransactions, MonthlyActivity)
