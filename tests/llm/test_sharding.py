"""Tests that rendezvous hashing respects shard weights and moves few records on resharding."""

import math
import re
import struct
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from strongroom.llm.queries import document_shards
from strongroom.llm.sharding import assign_shards, find_shard_moves, write_shards
from tests.llm.samples import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.support import (
    assert_count_close,
    assert_rows_equal,
    get_executed_plan,
    collect_sorted_rows,
    sample_dir,
)


def compute_expected_shard(key, weights):
    def compute_score(shard):
        digest = xxh64_intdigest(
            struct.pack("<i", shard), xxh64_intdigest(str(key).encode(), 42)
        )
        return -weights[shard] / math.log(((digest >> 12) + 0.5) / 2**52)

    return max(range(len(weights)), key=compute_score)


def assert_contiguous_slots(sharded_df):
    assignments = collect_sorted_rows(sharded_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert_rows_equal(
        assignments,
        [(shard, slot) for shard, size in shard_sizes.items() for slot in range(size)],
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = [1, 0, 2.5, 0.5]
    sharded_df = assign_shards(spark.range(20_000), "id", weights)
    assert_rows_equal(
        sharded_df.drop("slot"),
        [(n, compute_expected_shard(n, weights)) for n in range(20_000)],
    )
    shard_sizes = Counter(
        shard for (shard,) in collect_sorted_rows(sharded_df, "shard")
    )
    for shard, weight in enumerate(weights):
        assert_count_close(shard_sizes[shard], 5000 * weight)
    assert_contiguous_slots(sharded_df)


def test_resharding_moves_only_records_of_added_or_removed_shard(spark):
    scale_out_moves = collect_sorted_rows(
        find_shard_moves(spark.range(22_000), "id", [1] * 10, [1] * 11), "new_shard"
    )
    assert set(scale_out_moves) == {(10,)}
    assert_count_close(len(scale_out_moves), 2000)
    scale_in_moves_df = find_shard_moves(spark.range(99), "id", [1] * 3, [1, 0, 1])
    assert set(collect_sorted_rows(scale_in_moves_df, "old_shard")) == {(1,)}


def test_slots_are_independent_of_partitioning(spark, configure):
    expected = collect_sorted_rows(assign_shards(spark.range(2000), "id", [1, 1]))
    configure({"spark.sql.shuffle.partitions": "37"})
    assert_rows_equal(
        assign_shards(spark.range(2000).repartition(5), "id", [1, 1]), expected
    )


def test_assigns_all_edge_case_rows_and_preserves_columns(spark):
    documents_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "a"), (None, "b")]
    )
    sharded_df = assign_shards(documents_df, "doc_id", [1] * 3, identity=["text"])
    assert_rows_equal(
        sharded_df.drop("shard", "slot"), documents_df.drop("shard", "slot")
    )
    assert_contiguous_slots(sharded_df)
    assert collect_sorted_rows(assign_shards(documents(spark, []), "doc_id", [1])) == []


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [math.nan]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        assign_shards(spark.range(1), "id", weights)


def test_shard_files_are_written_in_slot_order(spark, configure, target):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_shards(assign_shards(spark.range(3000), "id", [1, 1]), target)
    files = sorted(Path(target, "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(len(slots)))


def test_shards_sample_without_python_udfs_or_single_task_per_shard(spark):
    def build_expected_row(row):
        text_bytes = row["text"].encode()
        key = row["doc_id"]
        shards = (
            compute_expected_shard(key, [1] * shard_count) for shard_count in (40, 41)
        )
        return key, len(text_bytes) + 16, zlib.crc32(text_bytes), "key", *shards

    result_df = document_shards(spark, sample_dir("sf0.01"))
    assert_rows_equal(
        result_df.drop("slot"),
        map(build_expected_row, read_sample_rows("sf0.01", "documents")),
    )
    plan = get_executed_plan(result_df)
    assert not re.search("Python|Arrow|Pandas|SinglePartition", plan)
    assert re.search(r"row_number\(\) windowspecdefinition\(shard#\d+, slice", plan)


def test_slots_for_duplicate_ids_are_independent_of_input_order(spark, tmp_path):
    rows = [(doc_id, f"text {n}") for doc_id in (None, 7) for n in range(50)]
    for name, ordered_rows in (("forward", rows), ("backward", rows[::-1])):
        documents(spark, ordered_rows).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
    forward_df = document_shards(spark, f"{tmp_path}/forward")
    assert_rows_equal(forward_df, document_shards(spark, f"{tmp_path}/backward"))
