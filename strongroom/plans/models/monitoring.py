"""Input drift and score drift metrics for the model monitoring dashboard."""

from datetime import datetime, timedelta
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.concurrency import MAX_CONCURRENT_JOBS, map_concurrently
from strongroom.functions.literals import sql_list, sql_literal
from strongroom.operators.combine import union_tables
from strongroom.operators.loads import each_load
from strongroom.operators.monitoring import (
    bin_number,
    decile_edges,
    population_stability,
    compute_score_metrics,
)
from strongroom.plans.base import Warehouse
from strongroom.plans.models.features import (
    aggregate_customer_signals,
    build_feature_snapshots,
)
from strongroom.plans.models.risk import (
    ModelRegistry,
    train_version,
    with_train_test_split,
)
from strongroom.plans.quality.declared import ACCOUNT_TYPES
from strongroom.plans.reports.deposits import get_month_end_balances
from strongroom.sources.batch_tables import format_load_batch_name
from strongroom.sources.inputs import create_local_relation
from strongroom.sources.scratch import materialise

# Score thresholds that separate the ten risk grades.
GRADE_EDGES = (0.01, 0.02, 0.03, 0.05, 0.075, 0.1, 0.15, 0.25, 0.5)

# Conventional thresholds for the population stability index (PSI).
WATCH_PSI, SHIFTED_PSI = 0.1, 0.25

_SCORES_SCHEMA = (
    "model_version string, load_ts timestamp_ntz, split string, label int, score double"
)


def compute_balance_psi(warehouse: Warehouse) -> DataFrame:
    """Compute the balance PSI per account type and month against the first month's deciles."""
    balances = get_month_end_balances(warehouse).filter(
        f"balance IS NOT NULL AND account_type IN {sql_list(ACCOUNT_TYPES)}"
    )
    balances = materialise(
        balances.select("account_type", "snapshot_month", "balance"), "balances"
    )
    # Both broadcast DataFrames have only one row per account type.
    first_months = balances.groupBy("account_type").agg(
        F.expr("min(snapshot_month) AS snapshot_month")
    )
    baseline = balances.join(F.broadcast(first_months), first_months.columns)
    bin_edges = F.broadcast(decile_edges(baseline, "account_type", "balance"))
    psi = population_stability(
        balances.join(bin_edges, "account_type"),
        "account_type",
        "snapshot_month",
        bin_number("balance", "edges"),
    )
    column_renames = {"baseline": "baseline_month", "row_count": "account_count"}
    return psi.withColumnsRenamed(column_renames)


def _train_due_versions(
    registry: ModelRegistry, snapshots: DataFrame, retrain_every: int
) -> None:
    """Train each scheduled version not yet in the registry on the last load before its cutoff."""
    existing_versions = set(registry.versions())

    def train_if_missing(load_ts: datetime) -> None:
        cutoff = load_ts + timedelta(microseconds=1)
        if format_load_batch_name(cutoff) not in existing_versions:
            train_version(
                registry, cutoff, snapshots.filter(f"load_ts = {sql_literal(load_ts)}")
            )

    labelled_loads = (
        load_ts for load_ts, _ in each_load(snapshots.filter("label IS NOT NULL"))
    )
    training_loads = islice(labelled_loads, 0, None, retrain_every)
    while batch := list(islice(training_loads, MAX_CONCURRENT_JOBS)):
        map_concurrently(snapshots.sparkSession, train_if_missing, batch)


def _score_all_versions(registry: ModelRegistry, snapshots: DataFrame) -> DataFrame:
    """Score snapshots with each stored version, from the last load before its cutoff onwards."""

    def score_version(version: str) -> DataFrame:
        cutoff = sql_literal(datetime.fromisoformat(registry.run(version)["cutoff"]))
        eligible_snapshots = snapshots.filter(
            f"coalesce(next_load_ts >= {cutoff}, true)"
        )
        return registry.score(
            version, with_train_test_split(eligible_snapshots)
        ).selectExpr(
            f"{sql_literal(version)} AS model_version",
            "load_ts",
            "split",
            "label",
            "score",
        )

    spark = snapshots.sparkSession
    scores = map_concurrently(spark, score_version, registry.versions())
    return union_tables([create_local_relation(spark, [], _SCORES_SCHEMA), *scores])


def build_score_history(
    warehouse: Warehouse, registry: ModelRegistry, retrain_every: int = 2
) -> DataFrame:
    """Compute score drift and performance metrics per model version and load.

    A new version is trained every ``retrain_every`` loads. Every registered version, including
    those from other jobs, then rescores all customers after each load from its cutoff onwards.
    A version's first row is its training baseline. Labels come from the next load, so they are null
    for the latest load. ``brier_score`` and ``auc`` are computed on the test split only.
    """
    signals = materialise(aggregate_customer_signals(warehouse), "signals")
    snapshots = materialise(build_feature_snapshots(signals), "snapshots")
    _train_due_versions(registry, snapshots, retrain_every)
    scored = materialise(_score_all_versions(registry, snapshots), "scores")
    keys = ["model_version", "load_ts"]
    psi = population_stability(
        scored, *keys, bin_number("score", f"array{GRADE_EDGES}")
    )
    averages = (
        F.expr("avg(score) AS mean_score"),
        F.expr("avg(label) AS trouble_rate"),
    )
    test_metrics = compute_score_metrics(scored.filter("split = 'test'"), keys).drop(
        "mean_score"
    )
    metrics = psi.join(scored.groupBy(keys).agg(*averages), keys).join(
        test_metrics, keys, "left"
    )
    return metrics.selectExpr(
        *keys,
        "int(load_ts = baseline) AS is_baseline",
        "row_count AS customer_count",
        "mean_score",
        "psi AS score_psi",
        f"CASE WHEN psi >= {SHIFTED_PSI} THEN 'SHIFTED' WHEN psi >= {WATCH_PSI} THEN 'WATCH' "
        "ELSE 'STABLE' END AS stability",
        "trouble_rate",
        "label_rate AS held_out_trouble_rate",
        "brier_score",
        "auc",
    )
