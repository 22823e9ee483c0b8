"""Tests for SimHash fingerprints and pigeonhole search against reference implementations."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from strongroom.llm import pigeonhole
from strongroom.llm.queries import simhash_groups
from strongroom.llm.simhash import drop_near_duplicates, group_near_duplicates
from strongroom.sources.inputs import create_local_relation
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    prose,
    read_sample_rows,
)
from tests.support import assert_rows_equal, collect_sorted_rows, sample_dir


def reference_simhash(text):
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance=4):
    def is_near_duplicate(pair):
        return (
            (fingerprints[pair[0]] ^ fingerprints[pair[1]]) % 2**64
        ).bit_count() <= max_distance

    return find_connected_components(
        fingerprints, filter(is_near_duplicate, combinations(fingerprints, 2))
    )


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def make_skewed_fingerprints():
    """Return random fingerprints, a cluster sharing most bits, and near-duplicates of both."""
    rng = random.Random(2)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    fingerprints += [fingerprints[5] ^ rng.getrandbits(22) for _ in range(400)]
    for _ in range(600):
        bits_to_flip = rng.sample(range(64), rng.randint(1, 7))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return sorted(set(map(signed, fingerprints)))


@pytest.mark.parametrize(
    "distance, partitions, chunk_rows",
    [(4, 3, 1024), (4, 2, 32), (6, 4, 32), (0, 2, 32)],
)
def test_search_finds_same_connected_components_as_brute_force(
    spark, configure, monkeypatch, distance, partitions, chunk_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    monkeypatch.setattr(
        pigeonhole, "partition_count", lambda rows, distance: partitions
    )
    fingerprints = make_skewed_fingerprints()
    fingerprints_df = create_local_relation(
        spark, zip(fingerprints), "item long"
    ).coalesce(2)
    edges = collect_sorted_rows(
        pigeonhole.link_similar_fingerprints(fingerprints_df, distance, chunk_rows)
    )
    assert find_connected_components(fingerprints, edges) == brute_force_groups(
        dict(zip(fingerprints, fingerprints)), distance
    )


def test_allocated_thresholds_have_minimum_cost_for_required_sum():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1)
    thresholds = pigeonhole.allocate_thresholds(costs)
    valid_allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for query in range(50):
        expected = min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, query].sum(),
        )
        assert tuple(thresholds[:, query] + 1) == expected


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = rng.integers(0, 2, (2000, 64))
    bits[:, ::4] = bits[:, :1] ^ (rng.random((2000, 16)) < 0.1)
    partitions = pigeonhole.group_correlated_bits(bits.T @ bits, 2000, 3)
    assert sorted(sum(partitions, ())) == list(range(64))
    assert set(range(0, 64, 4)) <= set(partitions[0])


def test_fingerprints_with_hot_key_skip_skewed_partition(spark):
    fingerprints_df = spark.range(60_000).selectExpr(
        "xxhash64(id) & IF(id % 2 = 0, -1L << 21, -1L) AS item"
    )
    plan = pigeonhole.SearchPlan.fit(fingerprints_df, 4)
    fingerprints = np.array(
        [value for (value,) in collect_sorted_rows(fingerprints_df.limit(400))]
    )
    thresholds = plan.thresholds(fingerprints)
    has_hot_key = fingerprints % 2**21 == 0
    assert (
        sorted(plan.partitions[0]) == list(range(21))
        and (thresholds.sum(axis=0) == 2).all()
    )
    assert (thresholds[0, has_hot_key] != 0).all() and (
        thresholds[0, ~has_hot_key] >= 0
    ).all()


def test_partition_count_decreases_for_very_large_corpus():
    assert [
        pigeonhole.partition_count(row_count, 4) for row_count in (0, 10**8, 10**10)
    ] == [3, 3, 2]


def test_sample_groups_match_brute_force(spark):
    rows = read_sample_rows("sf0.001", "documents")
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force_groups(fingerprints).items()
    ]
    assert_rows_equal(simhash_groups(spark, sample_dir("sf0.001")), expected)


def test_edge_case_fingerprints_match_reference(spark):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "two\twords", f"{EDGE_CASE_TEXTS[-1]} more"], -3)
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    roots = brute_force_groups(fingerprints)
    assert roots[-1] == -3 and roots[6] == 1 and roots[7] == 5
    expected = [
        (doc_id, signed(fingerprints[doc_id]), roots[doc_id]) for doc_id in texts
    ]
    assert_rows_equal(group_near_duplicates(documents(spark, texts.items())), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b = prose(50, 1), prose(50, 2)
    rows = [
        (7, text_a),
        (3, text_a.replace("e", "E")),
        (None, text_a),
        (5, text_b),
        (5, text_b),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert_rows_equal(
        deduplicated_df, documents(spark, [rows[1], (5, text_b), (8, None)])
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(drop_near_duplicates(documents(spark, []))) == []
