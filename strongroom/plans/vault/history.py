"""Alternative views of entity history: state changes, point-in-time tables and change capture."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.literals import sql_literal
from strongroom.operators.combine import with_keys
from strongroom.operators.loads import load_calendar
from strongroom.plans.base import Warehouse
from strongroom.plans.vault.entities import Entity
from strongroom.plans.vault.staging import stage
from strongroom.sources.batch_tables import AppendTable


def append_state_changes(
    warehouse: Warehouse, entity: Entity, sink: AppendTable, attribute: str
) -> None:
    """Append states that differ from the key's latest version, so A, B, A yields three versions.

    Each version gets ``version_no``, the previous value of ``attribute``, and an ``is_return`` flag
    set when the key reverts to an earlier state. New loads are deduplicated to one row per key and
    load before comparison with stored versions, so window size is bounded by the number of loads.
    """
    watermark = sink.newest_load()
    is_new = f"load_ts > {sql_literal(watermark)}"
    staged = stage(
        entity, warehouse.delivered(entity, watermark).filter(is_new), warehouse.as_of
    )
    states_df = staged.one_state_per_load().select(
        entity.hk, "load_ts", "hash_diff", attribute
    )
    if sink.batches():
        existing_df = with_keys(
            sink.read(), staged.keyed().select(entity.hk), staged.raw.count()
        )
        states_df = states_df.unionByName(existing_df.select(states_df.columns))
    key_window = Window.partitionBy(entity.hk).orderBy("load_ts")
    state_window = Window.partitionBy(entity.hk, "hash_diff").orderBy("load_ts")
    versions_df = (
        states_df.withColumn("previous_diff", F.lag("hash_diff").over(key_window))
        .filter("hash_diff IS DISTINCT FROM previous_diff")
        .select(
            "*",
            F.row_number().over(key_window).alias("version_no"),
            F.lag(attribute).over(key_window).alias(f"previous_{attribute}"),
            (F.row_number().over(state_window) > 1).cast("int").alias("is_return"),
        )
    )
    sink.append(versions_df.filter(is_new))


def build_point_in_time_table(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Return the satellite version in effect for each key at each load (``snapshot_ts``).

    Each version is exploded over the load numbers until the next version. This avoids a cross
    join of keys and loads, so the cost is proportional to the output size.
    """
    calendar_df = load_calendar(warehouse[entity.raw])
    versions_df = (
        warehouse.versions(entity)
        .groupBy(entity.hk, "load_ts")
        .agg(
            F.min(F.struct("hash_diff", *entity.attributes)).alias("version"),
            F.count_distinct("hash_diff").alias("new_versions"),
        )
    )
    window = f"(PARTITION BY {entity.hk} ORDER BY load_ts)"
    ranges_df = versions_df.join(calendar_df, "load_ts").selectExpr(
        entity.hk,
        "load_ts AS version_load_ts",
        "version.*",
        f"sum(new_versions) OVER {window} AS versions_known",
        f"sequence(load_no, coalesce(lead(load_no) OVER {window} - 1, last_load_no)) AS load_no",
    )
    snapshots_df = calendar_df.selectExpr("load_no", "load_ts AS snapshot_ts")
    return ranges_df.withColumn("load_no", F.explode("load_no")).join(
        snapshots_df, "load_no"
    )


def capture_changes(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Return the keys inserted, updated or deleted between consecutive full extracts.

    A key's state is a set of versions, but the sets are never collected. Each row is emitted for
    its own load and the next, and a version present in only one of the two indicates a change.
    """
    states_df = stage(entity, warehouse[entity.raw], warehouse.as_of).states()
    comparison_df = states_df.join(
        load_calendar(warehouse[entity.raw]), "load_ts"
    ).selectExpr(
        f"{entity.hk} AS hub_hk",
        "hash_diff",
        "stack(2, load_ts, true, next_load_ts, false) AS (compared_at, is_own_load)",
    )
    versions_df = (
        comparison_df.filter("compared_at IS NOT NULL")
        .groupBy("hub_hk", "compared_at", "hash_diff")
        .agg(
            F.expr("bool_or(is_own_load) AS is_in"),
            F.expr("bool_or(NOT is_own_load) AS was_in"),
        )
    )
    cdc_expr = (
        "CASE WHEN NOT bool_or(was_in) THEN 'INSERT' WHEN NOT bool_or(is_in) THEN 'DELETE' "
        "WHEN bool_or(is_in <> was_in) THEN 'UPDATE' END AS change_type"
    )
    cdc_df = versions_df.groupBy("hub_hk", F.expr("compared_at AS load_ts")).agg(
        F.expr(cdc_expr)
    )
    return cdc_df.filter("change_type IS NOT NULL")
