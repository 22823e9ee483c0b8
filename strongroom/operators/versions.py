"""Deduplicate versioned records by key and derive their validity ranges."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.literals import sql_literal

END_OF_TIME = datetime(9999, 12, 31)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``.

    Spark also applies a window group limit before the shuffle, so each map task emits one row per
    key regardless of how many it reads.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    ranked = df.selectExpr("*", f"{row_number} AS _position")
    return ranked.filter("_position = 1").drop("_position")


def latest_version(df: DataFrame, keys: Sequence[str], *tie_breakers: str) -> DataFrame:
    """Return the most recently loaded row for each key, breaking ties by smallest ``hash_diff``."""
    return first_per_key(df, keys, ["load_ts DESC", "hash_diff", *tie_breakers])


def with_validity_range(versions: DataFrame, key: str) -> DataFrame:
    """Add SCD Type 2 ``valid_to`` and ``current_flag``; a version ends when the key's next starts."""
    next_valid_from = f"lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from)"
    return versions.withColumns(
        {
            "valid_to": F.expr(
                f"coalesce({next_valid_from}, {sql_literal(END_OF_TIME)})"
            ),
            "current_flag": F.expr(f"int({next_valid_from} IS NULL)"),
        }
    )
