"""Hot key detection and skew-aware joins."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.operators.combine import broadcast_if_small
from strongroom.sources.scratch import materialise

SAMPLE_FRACTION = 0.01
# Approximate limit on the join output rows of one key in one task; above it, the key is salted.
PAIRS_PER_CELL = 50_000

# Fewer sample hits than this represent about a thousand rows at most, too few to cause a straggler.
_MIN_SAMPLE_HITS = 10
# Half as many rows can cause one when they are joined with each other.
_MIN_HOT_KEY_HITS = 5


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class KeySample:
    """The most frequent keys in a sample. Used only to choose between equivalent query plans."""

    hits: Mapping[object, int]
    hits_per_partition: float

    @property
    def salts(self) -> dict[object, int]:
        """The number of salt buckets for each key that would fill half a shuffle partition."""
        return {
            key: math.ceil(4 * n / self.hits_per_partition)
            for key, n in self.hits.items()
            if n >= _MIN_SAMPLE_HITS and n > self.hits_per_partition / 2
        }

    @property
    def has_crowd(self) -> bool:
        """Whether self-joining the rows of any one key would fill half a shuffle partition."""
        max_hits = max(self.hits.values(), default=0)
        return (
            max_hits >= _MIN_HOT_KEY_HITS
            and max_hits**2 / SAMPLE_FRACTION > self.hits_per_partition / 2
        )


def sample_keys(df: DataFrame, key: Column) -> KeySample:
    """Sample a key column. Two keys per shuffle partition are collected, as no more can be hot."""
    keys = df.sample(SAMPLE_FRACTION, seed=0).select(key.alias("key"))
    counts = keys.rollup("key").agg(
        F.count("*").alias("n"), F.grouping("key").alias("is_total")
    )
    top = (
        counts.orderBy(F.desc("is_total"), F.desc("n"))
        .limit(2 * _get_shuffle_partitions(df) + 1)
        .collect()
    )
    sample_size = top[0]["n"] if top else 0
    return KeySample(
        {row["key"]: row["n"] for row in top[1:]},
        sample_size / _get_shuffle_partitions(df),
    )


def has_hot_key(df: DataFrame, key: Column) -> bool:
    """Estimate from a sample whether any one key would fill half a shuffle partition."""
    return bool(sample_keys(df, key).salts)


def with_duplicate_counts(df: DataFrame, combine: bool) -> DataFrame:
    """Add ``copies``, the number of rows each row represents; ``combine`` collapses duplicates.

    Spark detects skew by compressed size, and duplicate rows compress to almost nothing. A hot
    group of duplicates must therefore be collapsed before a join and exploded again afterwards.
    """
    if "copies" not in df.columns:
        df = df.selectExpr("*", "1L AS copies")
    if not combine:
        return df
    return df.groupBy(df.drop("copies").columns).agg(F.expr("sum(copies) AS copies"))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    salts: Mapping[object, int] | None = None,
    condition: str = "true",
) -> DataFrame:
    """Perform an inner or left equi-join with an extra ``condition``, salting hot keys of ``left``.

    ``salts`` maps each hot key to its number of salt buckets; matching right rows are replicated to
    every bucket. Other keys rely on adaptive query execution (AQE), which splits a skewed join only
    when both sides come directly from a shuffle. A side that was just grouped by the key does not, so
    a hash of the key is added to the join keys to reshuffle both sides without changing the result.
    """
    left_salt = right_salt = F.lit(0)
    if salts:
        salt_map = F.create_map(*map(F.lit, chain.from_iterable(salts.items())))
        num_buckets = F.when(F.col(key).isin(*salts), salt_map[F.col(key)]).otherwise(1)
        left_salt = F.pmod(F.hash(*left.columns), num_buckets)
        right = right.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        right_salt = F.col("_salt")
    left = left.withColumn("_echo", F.hash(key).bitwiseXOR(left_salt))
    right = right.withColumn("_right_echo", F.hash(key).bitwiseXOR(right_salt))
    join_condition = F.expr(
        f"{key} = _right_key AND _echo = _right_echo AND ({condition})"
    )
    joined = left.join(right.withColumnRenamed(key, "_right_key"), join_condition, how)
    return joined.drop("_echo", "_right_echo", "_right_key", "_salt")


def many_to_many_skew_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform an inner equi-join, spreading keys with many rows on both sides across tasks.

    AQE detects skew by input size, so it leaves such a key in one task. Here the key is salted over
    a 2D grid: each left row is replicated across one grid row, each right row across one grid column.
    """
    num_partitions = _get_shuffle_partitions(left)
    tagged_keys = left.selectExpr(key, "1D AS l").unionByName(
        right.selectExpr(key, "1D AS r"), True
    )
    grids = (
        tagged_keys.groupBy(key)
        .agg(F.expr("sum(l) AS l"), F.expr("sum(r) AS r"))
        .filter(f"l * r > {PAIRS_PER_CELL}")
        .selectExpr(
            "*", f"ceil(least(l * r / {PAIRS_PER_CELL}, {4 * num_partitions})) AS cells"
        )
        .selectExpr("*", "least(ceil(sqrt(cells * l / r)), cells) AS _lines")
        .selectExpr(key, "_lines", "ceil(cells / _lines) AS _columns")
    )
    grids = broadcast_if_small(materialise(grids, "grids"))
    join_keys = [key, "_line", "_column"]

    def salt_and_repartition(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        salted = df.join(grids, key, "left").selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), coalesce({hashed_axis}s, 1)) AS {hashed_axis}",
            f"explode(sequence(0L, coalesce({replicated_axis}s, 1) - 1)) AS {replicated_axis}",
        )
        # An explicit partition count stops AQE from coalescing the partitions when the input is small.
        return salted.repartition(num_partitions, *join_keys)

    salted_left = salt_and_repartition(left, "_line", "_column")
    salted_right = salt_and_repartition(right, "_column", "_line")
    return salted_left.join(salted_right.hint("merge"), join_keys).drop(
        "_line", "_column"
    )
