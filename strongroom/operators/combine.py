"""Multi-table unions, and key lookups against large history tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.operators.bloom import FILTER_KEYS, BloomFilter

# This many 32-character hash keys keep the broadcast under 100 MB.
BROADCAST_KEYS = 1_000_000
# Above this many keys, use a Bloom filter (two bytes per key) where false positives are acceptable.
_MAX_IN_LIST_KEYS = 1_000


def union_tables(tables: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union one or more tables by column name; with ``fill``, missing columns are filled with null."""
    tables = list(tables)
    if len(tables) <= 1:
        return tables[0]
    # Spark analyses every intermediate union, so a balanced tree is much faster than a linear chain.
    middle = len(tables) // 2
    return union_tables(tables[:middle], fill).unionByName(
        union_tables(tables[middle:], fill), fill
    )


def unseen(df: DataFrame, existing: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return rows whose key is not in ``existing``. Existing keys are deduplicated before the shuffle."""
    return df.join(existing.selectExpr(*key_cols).distinct(), key_cols, "left_anti")


def find_new_rows_copartitioned(
    df: DataFrame, existing: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Like ``unseen``, for inputs that are co-partitioned on a subset of ``key_cols``.

    A join would reshuffle both sides on the full key, whereas a window reuses their partitioning.
    """
    combined = df.unionByName(
        existing.selectExpr(*key_cols, "true AS _is_stored"), True
    )
    key_exists = F.expr(f"max(_is_stored) OVER (PARTITION BY {', '.join(key_cols)})")
    return (
        combined.withColumn("_is_stored", key_exists)
        .filter("_is_stored IS NULL")
        .drop("_is_stored")
    )


def prefilter_by_keys(
    history: DataFrame, keys: DataFrame, key_count: int, num_partitions: int = 1
) -> DataFrame:
    """Filter ``history`` to rows matching ``keys`` without shuffling it; false positives may remain.

    ``key_count`` is an upper bound computed by the caller. Small key sets are broadcast directly, larger
    ones as a Bloom filter built with ``num_partitions``. If it would saturate, nothing is filtered.
    """
    if key_count <= _MAX_IN_LIST_KEYS:
        return history.join(F.broadcast(keys), keys.columns, "left_semi")
    if key_count > FILTER_KEYS:
        return history
    return BloomFilter(keys, key_count, num_partitions).candidates(history)


def with_keys(
    history: DataFrame, keys: DataFrame, key_count: int, on: Column | None = None
) -> DataFrame:
    """Return the rows of ``history`` that match ``keys`` on all its columns, or by the ``on`` condition.

    ``key_count`` is an upper bound computed by the caller. Small key sets are broadcast, so the history
    is scanned but not shuffled; larger ones use a semi join, after ``prefilter_by_keys`` where possible.
    """
    if key_count > BROADCAST_KEYS and on is None:
        history = prefilter_by_keys(history, keys, key_count)
    lookup = F.broadcast(keys) if key_count <= BROADCAST_KEYS else keys.distinct()
    return history.join(lookup, keys.columns if on is None else on, "left_semi")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_KEYS) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df
