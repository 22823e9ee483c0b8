"""Measure how well the cleaning rules detect injected faults."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.concurrency import map_concurrently
from strongroom.operators.combine import union_tables
from strongroom.plans.base import Warehouse
from strongroom.plans.prepare import faults
from strongroom.plans.prepare.extracts import undisturbed_customers
from strongroom.plans.quality.audits import CLEANING_RULE_CONDITIONS
from strongroom.plans.vault.entities import ACTIVITY, CUSTOMER, ENTITIES, Entity
from strongroom.sources.inputs import create_local_relation

# Maps each fault name to its row predicate and its replacement values by column.
FaultInjections = Mapping[str, tuple[Column, Mapping[str, Column]]]


def _build_fault_injections(
    df: DataFrame, fault_specs: Sequence[faults.Fault], seed: int
) -> FaultInjections:
    fault_exprs = ((fault, *faults.strike(df, fault, seed)) for fault in fault_specs)
    return {
        fault.name: (is_affected, {fault.column: value})
        for fault, is_affected, value in fault_exprs
    }


def _flag_detected_faults(
    warehouse: Warehouse,
    entity: Entity,
    df: DataFrame,
    injections: FaultInjections,
    to_raw: Callable[[DataFrame], DataFrame] = lambda corrupted_df: corrupted_df,
) -> DataFrame:
    """Return one row per fault and affected record, using a single scan.

    ``is_flagged`` is true if the fault triggers a rule that the original record does not. Each
    fault also gets a row with a null ``is_flagged``, so faults that affect no records still appear.
    """
    conditions = CLEANING_RULE_CONDITIONS[entity.name].values()
    rule_bitmask = " + ".join(
        f"IF({condition}, {1 << bit}, 0)" for bit, condition in enumerate(conditions)
    )

    def build_variant(
        name: str, is_affected: Column, replacements: Mapping[str, Column]
    ) -> Column:
        values = (
            replacements.get(column, F.col(column)).alias(column)
            for column in df.columns
        )
        return F.when(is_affected, F.struct(F.lit(name).alias("fault"), *values))

    variants = F.array(
        *(build_variant(name, *injection) for name, injection in injections.items())
    )
    affected_df = (
        faults.with_row_seed(df)
        .withColumn("hit", F.explode(variants))
        .dropna(subset="hit")
    )
    corrupted_df = entity.clean(affected_df, warehouse.as_of).selectExpr(
        "hit.*", f"{rule_bitmask} AS fired_anyway"
    )
    flags_df = entity.clean(to_raw(corrupted_df), warehouse.as_of).selectExpr(
        "fault", f"(({rule_bitmask}) & ~fired_anyway) <> 0 AS is_flagged"
    )
    fault_names_df = create_local_relation(
        warehouse.spark, ((name,) for name in injections), "fault string"
    )
    return union_tables([flags_df, fault_names_df], fill=True).withColumn(
        "table_name", F.lit(entity.raw)
    )


def _to_raw_events(events: DataFrame) -> DataFrame:
    event_time = F.coalesce(faults.shifted_time().cast("string"), "activity_timestamp")
    return events.withColumn("activity_timestamp", event_time)


def compute_detection_rates(warehouse: Warehouse, seed: int = faults.SEED) -> DataFrame:
    """Count the rows affected by each injected fault and those flagged by a cleaning rule.

    Faults are injected in isolation, so other faults and existing data quality issues do not
    inflate the detection rate.
    """

    def detect_faults(entity: Entity) -> DataFrame:
        if entity is CUSTOMER:
            df = faults.repeat_customers(undisturbed_customers(warehouse), seed)
            duplicate_injection = {"duplicate": (F.expr("copy_no > 1"), {})}
            injections = {
                **duplicate_injection,
                **_build_fault_injections(df, faults.CUSTOMER_FAULTS, seed),
            }
            return _flag_detected_faults(warehouse, entity, df, injections)
        if entity is ACTIVITY:
            df = faults.with_originals(warehouse[entity.raw])
            injections = _build_fault_injections(df, faults.EVENT_FAULTS, seed)
            return _flag_detected_faults(
                warehouse, entity, df, injections, _to_raw_events
            )
        df = warehouse[entity.raw]
        fault_specs = faults.value_faults(warehouse.as_of)[entity.raw]
        return _flag_detected_faults(
            warehouse, entity, df, _build_fault_injections(df, fault_specs, seed)
        )

    flags_df = union_tables(map_concurrently(warehouse.spark, detect_faults, ENTITIES))
    return flags_df.groupBy("table_name", "fault").agg(
        F.expr("count(is_flagged) AS rows_hit"),
        F.expr("count_if(is_flagged) AS rows_flagged"),
        F.expr("try_divide(count_if(is_flagged), count(is_flagged)) AS flagged_share"),
    )
