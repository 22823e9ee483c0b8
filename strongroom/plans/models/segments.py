"""Customer segmentation using k-means on balances, exposure, cards and channel usage."""

import json
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.concurrency import map_concurrently
from strongroom.sources.files import Folder

MEASURES = (
    "avg_monthly_balance",
    "exposure",
    "card_count",
    "txn_count",
    "total_events",
)
NUM_SEGMENTS = 5

# k-means can converge to a poor local optimum, so fit once per seed and keep the best model.
SEEDS = (1, 2, 3)

_CUSTOMERS_PER_TASK = 200_000
_MODEL_FILE = "models/segments.json"


def _log_transform_expr(measure: str) -> str:
    return f"log1p(double(greatest({measure}, 0)))"


def _inverse_stddev_expr(expr: str) -> str:
    """Return SQL for the inverse standard deviation, or 0 for a constant column.

    Compares min and max because rounding error can give a constant a non-zero standard deviation.
    """
    return f"IF(min({expr}) < max({expr}), 1 / stddev_pop({expr}), 0)"


def _standardise_measures(
    profile: DataFrame, means: list[float], scales: list[float]
) -> DataFrame:
    return profile.selectExpr(
        "customer_id",
        *(
            f"({_log_transform_expr(measure)} - {mean!r}D) * {scale!r}D AS {measure}"
            for measure, mean, scale in zip(MEASURES, means, scales)
        ),
    )


def _squared_distance_expr(centroid: list[str]) -> str:
    return " + ".join(
        f"pow({measure} - {coord}, 2)" for measure, coord in zip(MEASURES, centroid)
    )


@dataclass(frozen=True)
class Segmentation:
    """Scaling parameters for the log-transformed measures, and centroids in standardised units."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, profile: DataFrame, num_segments: int = NUM_SEGMENTS
    ) -> "Segmentation":
        """Fit k-means on the customer risk profile, or use one segment if no measure varies."""
        log_exprs = [_log_transform_expr(measure) for measure in MEASURES]
        num_customers, means, scales = profile.select(
            F.expr("count(*)"),
            F.array(*(F.expr(f"coalesce(avg({expr}), 0)") for expr in log_exprs)),
            F.array(*(F.expr(_inverse_stddev_expr(expr)) for expr in log_exprs)),
        ).first()
        if not any(scales):
            return cls(means, scales, [[0.0] * len(MEASURES)])

        # Initial centroids are sampled by row position, so partitioning and row order must be
        # deterministic.
        features = (
            _standardise_measures(profile, means, scales)
            .repartition(num_customers // _CUSTOMERS_PER_TASK + 1, "customer_id")
            .sortWithinPartitions("customer_id")
            .select(array_to_vector(F.array(*MEASURES)).alias("features"))
        )

        def fit_kmeans(seed: int) -> KMeansModel:
            return KMeans(k=num_segments, seed=seed, tol=1e-3).fit(features)

        models = map_concurrently(profile.sparkSession, fit_kmeans, SEEDS)
        best = min(
            models,
            key=lambda model: round(model.summary.trainingCost / num_customers, 9),
        )
        return cls(
            means,
            scales,
            sorted(centroid.tolist() for centroid in best.clusterCenters()),
        )

    def save(self, spark: SparkSession, root: str) -> None:
        """Save the segmentation as JSON under the warehouse root."""
        Folder(spark, root).write_text(_MODEL_FILE, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Segmentation":
        """Load the segmentation saved under the warehouse root."""
        return cls(**json.loads(Folder(spark, root).read_text(_MODEL_FILE)))

    def assign(self, profile: DataFrame) -> DataFrame:
        """Return ``customer_id``, the scaled measures and the nearest centroid's ``segment``."""
        distances = ", ".join(
            f"struct({_squared_distance_expr([f'{coord!r}D' for coord in centroid])}, {i} AS segment)"
            for i, centroid in enumerate(self.centres)
        )
        scaled = _standardise_measures(profile, self.means, self.scales)
        return scaled.selectExpr(
            "*", f"array_min(array({distances})).segment AS segment"
        )


def with_cohesion(assignments: DataFrame) -> DataFrame:
    """Return each customer's segment, segment size and squared distance from the segment mean."""
    segment_stats = assignments.groupBy("segment").agg(
        F.expr("count(*) AS segment_size"),
        *(F.expr(f"avg({measure}) AS mean_{measure}") for measure in MEASURES),
    )
    distance_expr = _squared_distance_expr([f"mean_{measure}" for measure in MEASURES])
    return assignments.join(F.broadcast(segment_stats), "segment").selectExpr(
        "customer_id", "segment", "segment_size", f"{distance_expr} AS squared_distance"
    )
