"""Backfill the earlier year's warehouse from its summaries, using the current rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.concurrency import map_concurrently
from strongroom.operators.hash_bytes import hashes_to_binary
from strongroom.operators.profiling import summarise_tables
from strongroom.plans.base import Warehouse
from strongroom.plans.mart.facts import FACT_BY_ENTITY
from strongroom.plans.mart.rebuild import rebuild_mart
from strongroom.plans.prepare.extracts import history_views
from strongroom.plans.vault.entities import CUSTOMER, OWNED_ENTITIES, Entity
from strongroom.plans.vault.loading import refresh_vault
from strongroom.plans.warehouse import DerivedWarehouse, StoredWarehouse
from strongroom.sources.scratch import materialise


def backfill(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> StoredWarehouse:
    """Rebuild the vault and mart at ``target`` from expanded summaries and current customers."""
    views = history_views(spark, source_dir)
    if missing := [entity.name for entity in OWNED_ENTITIES if entity.raw not in views]:
        raise FileNotFoundError(
            f"{source_dir} lacks the summaries for {', '.join(missing)}"
        )
    # Materialise each expanded view once, since the hub, link and satellite all read it.
    expanded = map_concurrently(
        spark, lambda view: materialise(views[view], view), views
    )
    warehouse = StoredWarehouse(spark, target)
    refresh_vault(
        DerivedWarehouse(spark, source_dir, given=dict(zip(views, expanded))), warehouse
    )
    rebuild_mart(warehouse)
    return warehouse


def compute_entity_counts(warehouse: Warehouse) -> DataFrame:
    """Count each entity's rows per layer, distinct versions and links to unknown customers."""

    def get_tables_to_count(entity: Entity) -> dict[str, DataFrame]:
        link_df = warehouse[entity.link]
        sat_df = warehouse[entity.satellite]
        return {
            "hub_rows": warehouse[entity.hub],
            "link_rows": link_df,
            "orphan_links": warehouse.orphan_links(entity),
            "satellite_rows": sat_df,
            "version_count": hashes_to_binary(
                sat_df.select(entity.hk, "hash_diff")
            ).distinct(),
            "fact_rows": warehouse[FACT_BY_ENTITY[entity.name]],
        }

    entity_dfs = map_concurrently(warehouse.spark, get_tables_to_count, OWNED_ENTITIES)
    tables = {
        (entity.name, metric): df.select()
        for entity, dfs_by_metric in zip(OWNED_ENTITIES, entity_dfs)
        for metric, df in dfs_by_metric.items()
    }
    counts_df = summarise_tables(["entity", "figure"], tables)
    return (
        counts_df.groupBy("entity")
        .pivot("figure", list(entity_dfs[0]))
        .agg(F.sum("row_count"))
    )
