"""Document quality classifier using boosted trees with text statistics as the only features.

Training extracts features from only a bounded sample of the labelled documents. Scoring is a column
expression, so filtering a corpus takes a single pass with no shuffle.
"""

import unicodedata
from collections import Counter
from functools import cache
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.batches import (
    Columns,
    ship_library_to_workers,
    from_matrix,
    map_batches,
)
from strongroom.llm.boosting import BoostingConfig, Forest
from strongroom.llm.corpus import bounded_sample, select_texts, sanitize_text
from strongroom.sources.scratch import materialise

# Minimum score for a document to be accepted.
THRESHOLD = 0.3
# Maximum number of labelled rows collected to the driver for training.
MAX_TRAINING_ROWS = 50_000

CHARACTER_KINDS = (
    "lower",
    "upper",
    "digit",
    "space",
    "sentence_mark",
    "punctuation",
    "symbol",
)
STATISTICS = (
    "characters",
    "words",
    "lines",
    "characters_per_word",
    "words_per_line",
    "longest_word",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "plain_word_share",
    "repeated_line_share",
    "repeated_line_character_share",
    "finished_line_share",
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
)

_SENTENCE_MARKS = ".,;:。，、"
_LINE_ENDINGS = tuple('.!?"”»。！？')
# Maps a Unicode general category, or its first letter, to a character kind.
_KIND_BY_CATEGORY = {
    "Lu": "upper",
    "L": "lower",
    "M": "lower",
    "N": "digit",
    "P": "punctuation",
}


def _classify_character(character: str) -> str:
    if character.isspace():
        return "space"
    if character in _SENTENCE_MARKS:
        return "sentence_mark"
    category = unicodedata.category(character)
    return _KIND_BY_CATEGORY.get(category) or _KIND_BY_CATEGORY.get(
        category[0], "symbol"
    )


@cache
def _kind_table() -> np.ndarray:
    """Build the kind lookup for the Unicode BMP. Higher code points use its last entry (symbol)."""
    return np.array(
        [
            CHARACTER_KINDS.index(_classify_character(chr(code)))
            for code in range(1 << 16)
        ],
        np.uint8,
    )


def text_statistics(text: str) -> list[float]:
    """Compute the ``STATISTICS`` features over the full text. All are zero for an empty text."""
    words = text.split()
    lines = list(filter(None, map(str.strip, text.splitlines())))
    word_counts = Counter(words)
    distinct_lines = set(lines)
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind_counts = np.bincount(
        _kind_table().take(code_points, mode="clip"), minlength=len(CHARACTER_KINDS)
    )
    n_characters = len(text) or 1
    n_words = len(words) or 1
    n_lines = len(lines) or 1
    return [
        len(text),
        len(words),
        len(lines),
        len(text) / n_words,
        len(words) / n_lines,
        max(map(len, word_counts), default=0),
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        sum(map(str.isalpha, words)) / n_words,
        (len(lines) - len(distinct_lines)) / n_lines,
        (sum(map(len, lines)) - sum(map(len, distinct_lines))) / n_characters,
        sum(line.endswith(_LINE_ENDINGS) for line in lines) / n_lines,
        *(kind_counts / n_characters).tolist(),
    ]


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    rows = [text_statistics(text.as_py()) for text in texts]
    return np.array(rows, np.float64).reshape(-1, len(STATISTICS))


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the 20% holdout split reserved for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit the model on at most ``max_rows`` documents whose ``quality`` in ``labels`` is 0 or 1.

    Held-out and null labels are excluded. Labels are deduplicated by ``doc_id``, keeping the lower
    value on conflict.
    """

    def extract_features(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc_id"],
            batch["quality"],
            from_matrix(_statistics_matrix(batch["text"])),
        )

    train_labels = labels.filter(~is_held_out() & F.col("quality").isin(0, 1))
    train_labels = train_labels.groupBy("doc_id").agg(
        F.expr("double(min(quality)) AS quality")
    )
    train_labels = materialise(
        train_labels.join(documents.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    sampled_labels = F.broadcast(bounded_sample(train_labels, "doc_id", max_rows))
    texts = select_texts(documents).join(sampled_labels, "doc_id")
    train_df = map_batches(
        texts, extract_features, "doc_id long, quality double, statistics array<double>"
    )
    train_df = train_df.groupBy("doc_id", "quality").agg(
        F.min("statistics").alias("statistics")
    )
    sample = train_df.toArrow().sort_by("doc_id")
    features = sample["statistics"].combine_chunks().flatten().to_numpy()
    return boosting.fit(
        features.reshape(-1, len(STATISTICS)), sample["quality"].to_numpy()
    )


def quality_score(spark: SparkSession, model: Forest) -> Column:
    """Return the predicted probability of label 1 for ``text``, treating null text as empty."""
    ship_library_to_workers(spark)

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(_statistics_matrix(texts)))

    return predict_quality(sanitize_text())


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = THRESHOLD,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` (0 or 1) for each input row.

    Texts are scored without truncation. Identical texts get identical scores, and null text is
    treated as empty. The threshold is inclusive. With no labels, every score is 0.5.
    """
    model = fit_quality_model(documents, labels, max_training_rows)

    def predict_quality(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], model.predict(_statistics_matrix(batch["text"]))

    scored = map_batches(
        select_texts(documents), predict_quality, "doc_id long, score double"
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``threshold``, preserving all columns."""
    model = fit_quality_model(documents, labels)
    return documents.filter(quality_score(documents.sparkSession, model) >= threshold)
