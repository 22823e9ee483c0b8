"""Tests that hyperplane LSH finds the same neighbors and groups as an all-pairs comparison."""

import math

import numpy as np
import pytest

from strongroom.llm import embedding_dedup, tiles
from strongroom.llm.embedding_dedup import Hashing, group_near_duplicate_vectors
from strongroom.sources.inputs import create_local_relation
from tests.llm.samples import find_connected_components, with_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted_rows


def make_embeddings_df(spark, rows, element_type="float"):
    df = create_local_relation(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )
    return with_conflicting_columns(df)


def make_clustered_vectors():
    """Generate unrelated vectors, a dense cluster, duplicates, pairs near cosine 0.95, and a chain."""
    rng = np.random.default_rng(3)
    unrelated = rng.standard_normal((400, 48))
    cluster = unrelated[0] + rng.uniform(0, 0.3, (250, 1)) * rng.standard_normal(
        (250, 48)
    )
    near_threshold = unrelated[1:200] + 0.33 * rng.standard_normal((199, 48))
    angles = 0.25 * np.arange(12)[:, None]
    chain = np.cos(angles) * np.eye(48)[0] + np.sin(angles) * np.eye(48)[1]
    vectors = np.vstack(
        [unrelated, cluster, cluster[:5].repeat(30, 0), near_threshold, 7 * chain]
    )
    return rng.permutation(vectors).astype(np.float32).astype(np.float64)


@pytest.mark.parametrize("chunk_rows", [512, 16])
def test_neighbor_counts_and_groups_match_brute_force(spark, configure, chunk_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    vectors = make_clustered_vectors()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    embeddings = make_embeddings_df(spark, enumerate(vectors.tolist()))
    assert_rows_equal(
        group_near_duplicate_vectors(embeddings, chunk_rows=chunk_rows),
        [
            (n, int(adjacency[n].sum()) - 1, component_ids[n], component_ids[n] == n)
            for n in component_ids
        ],
    )


def test_counts_dense_cluster_neighbors_without_pairwise_comparison(spark, monkeypatch):
    shuffle_row_counts = []

    def spy_in_tiles(*args):
        rows = tiles.in_tiles(*args)
        shuffle_row_counts.append(rows.count())
        return rows

    monkeypatch.setattr(embedding_dedup, "in_tiles", spy_in_tiles)
    vectors = 1 + 0.03 * np.random.default_rng(0).standard_normal((5000, 16))
    result = group_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist())), chunk_rows=64
    )
    assert_rows_equal(result, [(n, 4999, 0, n == 0) for n in range(5000)])
    assert shuffle_row_counts == [5000 * Hashing.sized(5000, 0.95, 1e-4).tables] * 2


def test_invalid_vectors_are_unmatched_and_extreme_magnitudes_match_by_direction(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [
        *enumerate(invalid_vectors + invalid_vectors),
        (20, [1.0, 2.0, 0.0]),
        (None, [1.0, 2.0]),
    ]
    duplicates = [
        (31, [1.0, 2.0]),
        (31, [1.0, 2.0]),
        (30, [1e300, 2e300]),
        (32, [1e-310, 2e-310]),
    ]
    assert_rows_equal(
        group_near_duplicate_vectors(
            make_embeddings_df(spark, singletons + duplicates, "double")
        ),
        [(n, 0, n, True) for n, _ in singletons]
        + [(n, 3, 30, n == 30) for n, _ in duplicates],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(group_near_duplicate_vectors(make_embeddings_df(spark, [])))
        == []
    )


@pytest.mark.parametrize("rows", [0, 10**4, 10**7, 10**10])
def test_bucket_size_and_false_negative_rate_are_bounded_at_any_scale(rows):
    hashing = Hashing.sized(rows, 0.95, 1e-4)
    bit_collision_probability = 1 - math.acos(0.95) / math.pi
    assert rows / 2**hashing.bits <= 128
    assert (1 - bit_collision_probability**hashing.bits) ** hashing.tables <= 1e-4
