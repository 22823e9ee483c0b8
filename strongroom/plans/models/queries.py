"""Model training, scoring and monitoring jobs that run on extracts or a stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.plans.models.monitoring import compute_balance_psi, build_score_history
from strongroom.plans.models.risk import ModelRegistry, train_and_score
from strongroom.plans.models.segments import Segmentation, with_cohesion
from strongroom.plans.reports.customers import build_risk_profile
from strongroom.plans.warehouse import open_warehouse
from strongroom.sources.scratch import materialise, new_scratch_folder


def balance_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the population stability index of each month's balances against the first month."""
    return compute_balance_psi(open_warehouse(spark, source_dir))


def risk_model_scores(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Train and save a risk model using features as of mid-year, then score every customer."""
    registry = ModelRegistry(spark, target or new_scratch_folder(spark, "warehouse"))
    return train_and_score(open_warehouse(spark, source_dir), registry)


def risk_model_monitoring(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Rescore customers after each load with the stored risk models and write the metrics."""
    target = target or new_scratch_folder(spark, "warehouse")
    history = build_score_history(
        open_warehouse(spark, source_dir), ModelRegistry(spark, target)
    )
    path = f"{target}/mart/risk_model_monitoring"
    history.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_segments(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Fit and save a five-segment clustering model, then assign each customer to a segment."""
    target = target or new_scratch_folder(spark, "warehouse")
    profile = materialise(
        build_risk_profile(open_warehouse(spark, source_dir)), "profile"
    )
    Segmentation.fit(profile).save(spark, target)
    return with_cohesion(Segmentation.load(spark, target).assign(profile))
