"""A size-bounded blocked Bloom filter, stored as a DataFrame so that Spark builds and broadcasts it.

A key's hash selects one block and one bit in each of the block's words (Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007), so a membership test is a single equi-join.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The largest filter has a false positive rate of 1 in 6 with this many keys, and 1 in 75 with half.
FILTER_KEYS = 100_000_000

# About 2**20 blocks of seven words keep the broadcast under 100 MB.
_MOST_BLOCKS, _WORDS = 2**20, 7
_KEYS_PER_BLOCK = 32


class BloomFilter:
    """Identifies rows that cannot match any of the ``key_count`` rows of ``keys``, without a shuffle.

    Probed DataFrames must have the columns of ``keys``, with the same types. Matching is null-safe.
    ``key_count`` only sizes the filter: an inaccurate count never causes false negatives.

    If the keys are hash-partitioned into a known number of partitions (``num_partitions``), each
    block is built within one partition, and only completed blocks are shuffled.
    """

    def __init__(self, keys: DataFrame, key_count: int, num_partitions: int = 1):
        self._digest = F.xxhash64(*keys.columns)
        num_blocks = min(key_count // _KEYS_PER_BLOCK + 1, _MOST_BLOCKS)
        self._block = F.pmod(
            F.hash(*keys.columns),
            math.ceil(num_blocks / num_partitions) * num_partitions,
        )
        words = (
            F.bit_or(self._bit(word)).alias(f"_word{word}") for word in range(_WORDS)
        )
        self._table = F.broadcast(keys.groupBy(self._block.alias("_block")).agg(*words))

    def _bit(self, word: int) -> Column:
        position = F.shiftright(self._digest, 6 * word).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    def _test(self, df: DataFrame, how: str) -> DataFrame:
        might_contain = self._block == self._table["_block"]
        for word in range(_WORDS):
            might_contain &= (
                self._table[f"_word{word}"].bitwiseAND(self._bit(word)) != 0
            )
        return df.join(self._table, might_contain, how)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows that match one of the keys, plus any false positives."""
        return self._test(df, "left_semi")

    def strangers(self, df: DataFrame) -> DataFrame:
        """Return the rows the filter rejects, which are guaranteed not to match any key."""
        return self._test(df, "left_anti")
