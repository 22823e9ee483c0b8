"""Incremental and full-refresh loading of the stored vault.

Cost scales with the size of a load: only its raw partitions are read, the hub, link and satellite
share one shuffle, and the stored history is scanned for matching keys without a full shuffle.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.concurrency import map_concurrently
from strongroom.functions.literals import sql_literal
from strongroom.operators.combine import union_tables
from strongroom.operators.loads import each_load
from strongroom.plans.base import Warehouse
from strongroom.plans.vault.entities import ENTITIES, Entity
from strongroom.plans.vault.staging import Staged, stage
from strongroom.plans.vault.tables import VAULT_TABLES, VaultTable, get_entity_tables
from strongroom.plans.warehouse import DerivedWarehouse, StoredWarehouse
from strongroom.sources.batch_tables import AppendTable, format_load_batch_name

log = logging.getLogger(__name__)


def read_rows_after_watermark(
    source: Warehouse,
    target: StoredWarehouse,
    entity: Entity,
    watermark: datetime = datetime.min,
) -> DataFrame:
    """Read raw rows loaded after ``watermark``, excluding withdrawn loads."""
    raw_df = source.delivered(entity, watermark).filter(
        f"load_ts > {sql_literal(watermark)}"
    )
    return target.without_withdrawn(raw_df)


def _for_all_entities(
    target: StoredWarehouse, load_entity: Callable[[Entity], None]
) -> None:
    """Load entities concurrently, starting with slow event tables so small ones fill idle slots."""
    with target.loading(VAULT_TABLES):
        map_concurrently(target.spark, load_entity, reversed(ENTITIES))


def refresh_vault(source: Warehouse, target: StoredWarehouse) -> None:
    """Rebuild all 17 vault tables from the raw views of ``source``, in one pass per view."""

    def refresh_entity(entity: Entity) -> None:
        raw_df = read_rows_after_watermark(source, target, entity)
        with stage(entity, raw_df, target.as_of).shared(raw_df.count()) as staged:
            map_concurrently(
                target.spark,
                lambda table: target.replace(table.name, table.rows(staged)),
                get_entity_tables(entity),
            )

    _for_all_entities(target, refresh_entity)


def append_new_rows(
    staged: Staged,
    row_count: int,
    sinks: Mapping[VaultTable, AppendTable],
    batch_name: str | None = None,
) -> None:
    """Append new staged rows to the given entity tables, as ``batch_name`` or the next batch.

    The tables share one shuffle of the rows and one broadcast of their keys to prefilter history.
    """
    history_dfs = [
        sink.read().selectExpr(f"'{table.name}' AS table_name", *table.identity)
        for table, sink in sinks.items()
        if sink.batches()
    ]

    def write_table(table: VaultTable) -> None:
        predicate = f"table_name = '{table.name}'"
        df = (
            table.beyond(cached, existing_df.filter(predicate))
            if history_dfs
            else table.rows(cached)
        )
        if batch_name:
            sinks[table].write(batch_name, df)
        else:
            sinks[table].append(df)

    with staged.shared(row_count) as cached, ExitStack() as stack:
        if history_dfs:
            existing_df = cached.known(
                union_tables(history_dfs, fill=True), row_count
            ).persist()
            stack.callback(existing_df.unpersist)
        map_concurrently(cached.raw.sparkSession, write_table, sinks)


def catch_up(
    source: Warehouse, target: StoredWarehouse, table_names: Collection[str]
) -> None:
    """Append all pending loads to the given vault tables as one batch, scanning history once.

    Tables with the same entity and watermark share one shuffle of the pending rows.
    """

    def append_pending(
        table: VaultTable, sink: AppendTable, pending_df: DataFrame
    ) -> None:
        if not sink.batches():
            sink.append(table.rows(stage(table.entity, pending_df, target.as_of)))
        elif row_count := pending_df.count():
            staged = stage(table.entity, pending_df, target.as_of)
            sink.append(table.additions(staged, row_count, sink.read()))

    def update_entity(entity: Entity) -> None:
        sinks_by_watermark = defaultdict(dict)
        for table in (VAULT_TABLES[name] for name in table_names):
            if table.entity is entity:
                sink = target.vault_table(table.name)
                sinks_by_watermark[sink.newest_load()][table] = sink
        for watermark, sinks in sinks_by_watermark.items():
            pending_df = read_rows_after_watermark(source, target, entity, watermark)
            if len(sinks) == 1:
                append_pending(*sinks.popitem(), pending_df)
            elif (row_count := pending_df.count()) or watermark == datetime.min:
                append_new_rows(
                    stage(entity, pending_df, target.as_of), row_count, sinks
                )

    with target.loading(table_names):
        map_concurrently(target.spark, update_entity, reversed(ENTITIES))


def update_vault_tables(
    spark: SparkSession,
    source_dir: str,
    target: str | None,
    table_names: Collection[str],
) -> StoredWarehouse:
    """Apply pending loads to the given vault tables and return the warehouse at ``target``."""
    vault = StoredWarehouse(spark, target)
    catch_up(DerivedWarehouse(spark, source_dir), vault, table_names)
    return vault


def _append_loads_sequentially(
    source: Warehouse, target: StoredWarehouse, entity: Entity
) -> None:
    sinks = {
        table: target.vault_table(table.name) for table in get_entity_tables(entity)
    }
    watermarks = {table: sink.newest_load() for table, sink in sinks.items()}

    def append_load(load_ts: datetime, row_count: int) -> None:
        batch = format_load_batch_name(load_ts)
        pending = [
            t
            for t in sinks
            if load_ts > watermarks[t] and not sinks[t].has_batch(batch)
        ]
        if pending:
            staged = stage(
                entity, source.delivered(entity, load_ts, load_ts), target.as_of
            )
            append_new_rows(
                staged, row_count, {table: sinks[table] for table in pending}, batch
            )
            log.info(
                "the load of %s is in %s",
                load_ts,
                ", ".join(table.name for table in pending),
            )

    for load in each_load(
        read_rows_after_watermark(source, target, entity, min(watermarks.values()))
    ):
        append_load(*load)
    for sink in sinks.values():
        sink.create()


def load_vault(
    source: Warehouse, target: StoredWarehouse, full_refresh: bool = False
) -> None:
    """Bring the vault of ``target`` up to date with the raw views of ``source``.

    Each table processes the loads after its own watermark, oldest first, and commits each as one
    batch. Loading is therefore idempotent, and an interrupted run can safely be restarted.
    """
    if full_refresh:
        refresh_vault(source, target)
    else:
        _for_all_entities(
            target, lambda entity: _append_loads_sequentially(source, target, entity)
        )


def build_load_report(source: Warehouse, vault: Warehouse) -> DataFrame:
    """Report source, inserted and cumulative row counts for each table and load."""
    views = [entity.raw for entity in ENTITIES]
    tables = {view: source[view] for view in views} | {
        name: vault[name] for name in VAULT_TABLES
    }
    union_df = union_tables(
        df.selectExpr(f"'{name}' AS name", "load_ts") for name, df in tables.items()
    )
    counts_df = (
        union_df.groupBy("load_ts").pivot("name", list(tables)).count().fillna(0)
    )
    stack_args = ", ".join(
        f"'{name}', {t.entity.raw}, {name}" for name, t in VAULT_TABLES.items()
    )
    return counts_df.selectExpr(
        "load_ts",
        f"stack({len(VAULT_TABLES)}, {stack_args}) AS (table_name, rows_offered, rows_added)",
    ).selectExpr(
        "table_name",
        "load_ts",
        "rows_offered",
        "rows_added",
        "sum(rows_added) OVER (PARTITION BY table_name ORDER BY load_ts) AS rows_total",
    )
