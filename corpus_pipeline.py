"""Pipeline from raw documents to packed training sequences, built on ``strongroom.llm``.

Each stage takes the Spark session, the documents returned by the previous stage, and the source
directory, which also contains the quality labels and the benchmark.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.corpus import read_table
from strongroom.llm.decontamination import drop_contaminated
from strongroom.llm.packing import (
    tokenize_and_split,
    pack_pieces,
    packing_manifest,
    sequences,
)
from strongroom.llm.quality import drop_low_quality
from strongroom.llm.secret_scan import PLACEHOLDER, redact_secrets
from strongroom.llm.simhash import drop_near_duplicates
from strongroom.sources.scratch import materialise

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

SEQUENCE_TOKENS = 1024


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for redacted documents."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    redacted_length = F.when(F.col("text").contains(PLACEHOLDER), F.length("text"))
    return redacted_df.withColumn(
        "n_chars", redacted_length.otherwise(F.col("n_chars"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 1024 tokens."""
    return packing_manifest(docs, SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def _apply_stages(
    stages: Sequence[Stage], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to shared storage and read back."""
    return _apply_stages(STAGES, spark, sf_dir)


def build_training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the sequences in the ``run`` manifest, with their token ids and document offsets."""
    cleaned_df = _apply_stages(STAGES[:-1], spark, sf_dir)
    return sequences(
        pack_pieces(tokenize_and_split(cleaned_df, SEQUENCE_TOKENS), SEQUENCE_TOKENS)
    )
