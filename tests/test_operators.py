"""Test the generic operators against brute-force reference results."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from strongroom.operators import combine, expansion, monitoring, timeline
from strongroom.operators.bloom import FILTER_KEYS, BloomFilter
from strongroom.operators.components import connected_components
from strongroom.sources.inputs import create_local_relation
from tests.support import assert_rows_equal, get_executed_plan, collect_sorted_rows


def timestamp_at_minute(n):
    return datetime(2024, 3, 10) + timedelta(minutes=n)


@pytest.mark.parametrize("expected_rows", [None, 5])
def test_explode_by_count_numbers_rows_for_any_count(spark, expected_rows):
    large_count = 100 * expansion.MIN_CHUNK_ROWS + 1
    df = create_local_relation(
        spark, [(n,) for n in (None, -1, 0, 1, 3, large_count)], "count int"
    )
    rows = collect_sorted_rows(
        expansion.explode_by_count(df, "count", "n", expected_rows)
    )
    assert len(rows) == expansion.sum_row_counts(df, "count")
    assert Counter(rows) == Counter(
        (c, n) for c in (1, 3, large_count) for n in range(1, c + 1)
    )


def test_decile_edges_are_exact_in_every_group(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(6)
    groups = {
        size: sorted(rng.randrange(90) for _ in range(size)) for size in (1, 7, 10, 333)
    }
    df = create_local_relation(
        spark, [(g, v) for g in groups for v in groups[g]], "g int, v int"
    )
    expected = [
        (size, [values[math.ceil(k * size / 10) - 1] for k in range(1, 10)])
        for size, values in groups.items()
    ]
    assert_rows_equal(monitoring.decile_edges(df, "g", "v"), expected)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(1000), 400)
    chain = nodes[:150]
    star = nodes[150:380]
    ring = nodes[380:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(ring + ring[:1]),
    ] * 2
    roots_df = connected_components(create_local_relation(spark, edges, "a int, b int"))
    components = (chain, star, ring)
    assert_rows_equal(
        roots_df, [(node, min(c)) for c in components for node in c if node != min(c)]
    )


def test_gap_equal_to_timeout_starts_new_session(spark):
    intervals = [
        (0, 0),
        (29, 29),
        (59, 59),
        (60, 200),
        (100, 100),
        (229, 229),
        (229, 229),
        (300, 300),
    ]
    df = create_local_relation(
        spark,
        [
            ("a", timestamp_at_minute(start), timestamp_at_minute(end), 1)
            for start, end in intervals
        ],
        "key string, session_start timestamp_ntz, session_end timestamp_ntz, n bigint",
    )
    expected = [(0, 29, 2), (59, 229, 5), (300, 300, 1)]
    assert_rows_equal(
        timeline.merge_sessions(df, "key", 30, ["n"]),
        [
            ("a", timestamp_at_minute(start), timestamp_at_minute(end), n)
            for start, end, n in expected
        ],
    )


def test_latest_event_time_matches_brute_force_search(spark):
    rng = random.Random(5)
    lookups, events = (
        [
            (rng.randrange(3), timestamp_at_minute(5 * rng.randrange(100)))
            for _ in range(n)
        ]
        for n in (200, 40)
    )
    matched_df = timeline.with_latest_event_time(
        create_local_relation(spark, lookups, "key int, at timestamp_ntz"),
        create_local_relation(spark, events, "key int, event timestamp_ntz"),
        "key",
        "at",
        "event",
        30,
    )

    def find_latest_event_time(key, ts):
        in_window = (
            e for k, e in events if k == key and ts - timedelta(minutes=30) <= e <= ts
        )
        return max(in_window, default=None)

    assert_rows_equal(
        matched_df, [(key, ts, find_latest_event_time(key, ts)) for key, ts in lookups]
    )


@pytest.mark.parametrize("key_count", [2, combine.BROADCAST_KEYS + 1, FILTER_KEYS + 1])
def test_keys_are_broadcast_only_within_threshold(spark, configure, key_count):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keys_df = create_local_relation(spark, [("a",), ("b",)], "hk string")
    history_df = create_local_relation(spark, [("a",), ("a",), ("c",)], "hk string")
    matched_df = combine.with_keys(history_df, keys_df, key_count)
    assert collect_sorted_rows(matched_df) == [("a",), ("a",)]
    plan = get_executed_plan(matched_df)
    assert ("BroadcastHashJoin [hk" in plan) == (key_count == 2)
    assert ("Broadcast" in plan) == (key_count <= FILTER_KEYS)


@pytest.mark.parametrize("key_count", [0, 1, 30_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, key_count):
    df = spark.range(200_000).selectExpr(
        "id", "md5(string(nullif(id, 0))) AS hk", "0 AS _block"
    )
    bloom = BloomFilter(df.filter(f"id < {key_count}").select("hk"), key_count)
    count_exprs = f"count_if(id < {key_count})", "count(*)"
    ((true_positives, candidate_count),) = collect_sorted_rows(
        bloom.candidates(df), *count_exprs
    )
    assert true_positives == key_count and candidate_count - true_positives < 1000
    assert collect_sorted_rows(bloom.strangers(df), *count_exprs) == [
        (0, 200_000 - candidate_count)
    ]


def test_score_metrics_match_brute_force_calculation(spark):
    rng = random.Random(2)
    scores = [rng.randrange(17) / 16 for _ in range(200)]
    labelled = [("known", score, int(rng.random() < score)) for score in scores]
    schema = "g string, score double, label int"
    df = create_local_relation(spark, [*labelled, ("open", 0.5, None)], schema)
    positives, negatives = (
        [s for _, s, label in labelled if label == class_label]
        for class_label in (1, 0)
    )
    auc = (
        sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
        / len(positives)
        / len(negatives)
    )
    brier = sum((score - label) ** 2 for _, score, label in labelled) / 200
    assert_rows_equal(
        monitoring.compute_score_metrics(df, ["g"]),
        [
            ("known", sum(scores) / 200, len(positives) / 200, brier, auc),
            ("open", 0.5, None, None, None),
        ],
    )
