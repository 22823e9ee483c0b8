"""Weighted rendezvous hashing of records onto shards, using only built-in Spark functions.

Each shard is scored by hashing the record's key with the shard index, and the highest score wins
(Thaler and Ravishankar, 1998; weights after Schindelhauer and Schomaker, 2005). Scores are
independent of the other shards, so adding a shard only moves records into that shard, and retiring
a shard or lowering its weight only moves records out of it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm.numbering import add_group_row_number


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the key's shard: an index into ``weights``, chosen in proportion to its weight.

    A weight of zero retires a shard without renumbering the others. Keys are hashed as strings, so
    widening the key type does not change assignments. All null keys map to the same shard.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        hash_bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 12)
        score = F.when(weight > 0, F.log((hash_bits + 0.5) / 2.0**52) / weight)
        return F.struct(score.alias("score"), shard.alias("shard"))

    weight_strings = F.split(
        F.lit(",".join(repr(float(weight)) for weight in weights)), ","
    )
    return F.array_max(F.transform(weight_strings.cast("array<double>"), score_shard))[
        "shard"
    ]


def assign_shards(
    records: DataFrame, key: str, weights: Sequence[float], identity: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, a deterministic pseudo-random position within the shard.

    Slots are contiguous from 0. Records with the same key share a shard and get different slots.
    For skewed keys, ``identity`` names columns that distinguish the records, which distributes the
    row numbering across tasks. Existing ``shard`` or ``slot`` columns are replaced and all others
    are preserved. Empty input returns no rows.
    """
    sharded_df = records.withColumn("shard", shard_for_key(F.col(key), weights))
    return add_group_row_number(sharded_df, "shard", [key, *identity], "slot")


def find_shard_moves(
    records: DataFrame,
    key: str,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
) -> DataFrame:
    """Return the key, ``old_shard`` and ``new_shard`` of records reassigned by the new weights."""
    assignments_df = records.select(
        key,
        shard_for_key(F.col(key), old_weights).alias("old_shard"),
        shard_for_key(F.col(key), new_weights).alias("new_shard"),
    )
    return assignments_df.filter("old_shard <> new_shard")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new folder as Parquet, partitioned by ``shard``.

    A large shard is written by multiple tasks. Reading its files in name order gives slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
