"""Customer risk model: logistic regression for the probability of an overdraft or blocked card."""

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.hashing import hash_key
from strongroom.operators.monitoring import compute_score_metrics
from strongroom.plans.base import Warehouse
from strongroom.plans.models.features import (
    FEATURES,
    aggregate_customer_signals,
    build_labelled_examples,
)
from strongroom.sources.batch_tables import format_load_batch_name
from strongroom.sources.files import Folder
from strongroom.sources.scratch import materialise

MID_YEAR_CUTOFF = datetime(2024, 7, 2)

# Regularisation gives a unique optimum and the tight tolerance ensures convergence to it,
# so training is reproducible.
HYPERPARAMETERS = {"regParam": 0.002, "maxIter": 100, "tol": 1e-9}


class ModelRegistry:
    """Versioned store of fitted risk models and their training run metadata."""

    def __init__(self, spark: SparkSession, root: str):
        self._folder = Folder(spark, f"{root}/models/risk")

    def versions(self) -> list[str]:
        """List the versions whose run completed and produced a model."""
        completed_versions = (
            path.split("/")[0] for path in self._folder.glob("*/run.json")
        )
        return [
            version
            for version in completed_versions
            if self.run(version).get("fitted", True)
        ]

    def fit(self, version: str, train_df: DataFrame) -> None:
        """Fit and save a model. ``train_df`` must contain at least one labelled example."""
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(family="binomial", **HYPERPARAMETERS),
        ]
        model = Pipeline(stages=stages).fit(train_df)
        model.write().overwrite().save(f"{self._folder.path}/{version}/model")

    def score(self, version: str, df: DataFrame) -> DataFrame:
        """Add ``score``, the predicted risk event probability. ``df`` must contain the features."""
        model = PipelineModel.load(f"{self._folder.path}/{version}/model")
        score = vector_to_array(F.col("probability"))[1].alias("score")
        return model.transform(df).select(*df.columns, score)

    def record_run(self, version: str, metadata: Mapping[str, object]) -> None:
        """Write a version's features, hyperparameters and metadata, marking its run complete."""
        record = {"features": list(FEATURES), "parameters": HYPERPARAMETERS, **metadata}
        self._folder.write_text(
            f"{version}/run.json", json.dumps(record, indent=2, default=str)
        )

    def run(self, version: str) -> dict:
        """Read the run metadata for a version."""
        return json.loads(self._folder.read_text(f"{version}/run.json"))


def with_train_test_split(df: DataFrame) -> DataFrame:
    """Add a deterministic, hash-based ``split`` that assigns about 25% of customers to ``test``."""
    is_held_out = hash_key("customer_number").rlike("[0-3]$")
    return df.withColumn("split", F.when(is_held_out, "test").otherwise("train"))


def train_version(
    registry: ModelRegistry, cutoff: datetime, examples: DataFrame
) -> DataFrame:
    """Train, save and evaluate a model version; return the examples with ``split`` and ``score``.

    If the training split is empty, the run is recorded as unfitted and every score is 0.5.
    """
    version = format_load_batch_name(cutoff)
    examples = with_train_test_split(examples)
    train_df = examples.filter("split = 'train'")
    if train_df.isEmpty():
        registry.record_run(version, {"cutoff": cutoff, "fitted": False})
        return examples.withColumn("score", F.lit(0.5))
    registry.fit(version, train_df)
    scored = registry.score(version, examples)
    metrics = {
        row["split"]: row.asDict()
        for row in compute_score_metrics(scored, ["split"]).collect()
    }
    registry.record_run(version, {"cutoff": cutoff, "fitted": True, "quality": metrics})
    return scored


def train_and_score(
    warehouse: Warehouse, registry: ModelRegistry, cutoff: datetime = MID_YEAR_CUTOFF
) -> DataFrame:
    """Train on features from before ``cutoff`` to predict later risk events; score customers."""
    examples = materialise(
        build_labelled_examples(aggregate_customer_signals(warehouse), cutoff),
        "examples",
    )
    scored = train_version(registry, cutoff, examples)
    return scored.select("customer_number", "split", "label", "score")
