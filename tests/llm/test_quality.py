"""Tests for the boosted-tree quality classifier: nonlinear fit and held-out evaluation."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from strongroom.llm import quality
from strongroom.llm.boosting import BoostingConfig
from strongroom.llm.corpus import bounded_sample, read_table
from strongroom.llm.queries import quality_scores
from strongroom.sources.inputs import create_local_relation
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    collect_sorted_rows,
    sample_dir,
)


def labels(spark, rows):
    return with_conflicting_columns(
        create_local_relation(spark, rows, "doc_id long, quality int")
    )


def test_trees_fit_circular_boundary_and_predictions_match_recursive_traversal():
    points = np.random.default_rng(0).normal(size=(6000, 3))
    in_circle = (np.hypot(points[:, 0], points[:, 1]) < 1.1).astype(float)
    model = BoostingConfig().fit(points[:5000], in_circle[:5000])
    probabilities = model.predict(points[5000:])
    assert ((probabilities > 0.5) == in_circle[5000:]).mean() > 0.97

    def traverse(point, tree, node=0):
        if node >= 15:
            return model.leaf_value[tree, node - 15]
        goes_right = point[model.feature[tree, node]] > model.threshold[tree, node]
        return traverse(point, tree, 2 * node + 1 + goes_right)

    margins = [
        model.bias + sum(traverse(point, tree) for tree in range(60))
        for point in points[-50:]
    ]
    assert probabilities[-50:] == pytest.approx(1 / (1 + np.exp(-np.array(margins))))


def test_text_statistics_match_hand_computed_values():
    statistics = quality.text_statistics("Go go go.\n\n$1\n$1")
    values = dict(zip(quality.STATISTICS, statistics, strict=True))
    assert (values["characters"], values["words"], values["lines"]) == (16, 5, 3)
    assert (values["top_word_share"], values["echoed_word_share"]) == (0.4, 0.2)
    assert values["repeated_line_share"] == values["finished_line_share"] == 1 / 3
    assert (
        values["symbol_share"]
        == values["digit_share"]
        == 2 * values["upper_share"]
        == 2 / 16
    )


def test_accuracy_on_held_out_documents(spark):
    results_by_id = {
        row[0]: row[1:]
        for row in collect_sorted_rows(quality_scores(spark, sample_dir("sf0.1")))
    }
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, (held_out, _, _) in results_by_id.items()
    )
    assert all(
        0 <= score <= 1 and prediction == (score >= 0.3)
        for _, score, prediction in results_by_id.values()
    )
    held_out_rows = [
        row
        for row in read_sample_rows("sf0.1", "labels")
        if results_by_id[row["doc_id"]][0]
    ]
    assert (
        np.mean(
            [results_by_id[row["doc_id"]][2] == row["quality"] for row in held_out_rows]
        )
        > 0.95
    )


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark):
    documents_df, labels_df = (
        read_table(spark, sample_dir("sf0.01"), table)
        for table in ("documents", "labels")
    )
    flipped_label = F.when(quality.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    assert_rows_equal(
        quality.classify_quality(
            documents_df.repartition(3), labels_df.withColumn("quality", flipped_label)
        ),
        quality.classify_quality(documents_df, labels_df),
    )


def test_scores_edge_case_rows_and_drops_only_low_quality_documents(spark):
    clean_rows = [(n, prose(n, n)) for n in range(100, 160)]
    spam_rows = [(n, "BUY!! " * n) for n in range(200, 260)]
    quality_labels = [(n, int(n < 200)) for n, _ in clean_rows + spam_rows] + [
        (100, 1),
        (0, None),
        (None, 0),
        (999, 0),
    ]
    quality_labels = labels(spark, quality_labels)
    filtered_df = quality.drop_low_quality(
        documents(spark, clean_rows + spam_rows), quality_labels
    )
    assert_rows_equal(filtered_df, documents(spark, clean_rows))
    assert "Exchange" not in get_executed_plan(filtered_df)

    rows = [
        *clean_rows,
        *spam_rows,
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, ""),
    ]
    scored_rows = collect_sorted_rows(
        quality.classify_quality(documents(spark, rows), quality_labels),
        "doc_id",
        "score",
    )
    assert len(scored_rows) == len(rows) and all(
        0 < score < 1 for _, score in scored_rows
    )
    assert dict(scored_rows)[0] == dict(scored_rows)[1] == dict(scored_rows)[None]


def test_accepts_documents_with_neutral_score_when_labels_are_empty(spark):
    empty_labels_df = labels(spark, [])
    scored_df = quality.classify_quality(documents(spark, [(1, "a")]), empty_labels_df)
    assert_rows_equal(scored_df, [(1, False, 0.5, 1)])
    assert (
        collect_sorted_rows(
            quality.classify_quality(documents(spark, []), empty_labels_df)
        )
        == []
    )


def test_training_sample_is_bounded_and_deterministic(spark):
    sample = collect_sorted_rows(bounded_sample(spark.range(50_000), "id", 300))
    assert len(sample) == 300
    assert (
        collect_sorted_rows(
            bounded_sample(spark.range(50_000).repartition(3), "id", 300)
        )
        == sample
    )
