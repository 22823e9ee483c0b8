"""Assign row numbers within a few very large groups without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def add_group_row_number(
    df: DataFrame, group_col: str, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a consecutive zero-based row number within each non-null ``group_col``.

    Rows are ordered by a hash of ``key_cols``. The leading bits of that hash split each group into
    more buckets than there are shuffle partitions. Each bucket is numbered independently and offset
    by the row count of the preceding buckets. The result does not depend on the partitioning.
    ``df`` is evaluated twice, so it must be deterministic.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*key_cols, F.lit("order"))
    bucket_col = unique_column_name(df, "slice")
    offset_col = unique_column_name(df, "rows_before")
    bucketed = df.withColumn(
        bucket_col, F.shiftright(key_hash, 63 - n_partitions.bit_length())
    )

    running_total = F.sum("count").over(
        Window.partitionBy(group_col).orderBy(bucket_col)
    )
    bucket_sizes = bucketed.groupBy(group_col, bucket_col).count()
    offsets = bucket_sizes.select(
        group_col, bucket_col, (running_total - F.col("count")).alias(offset_col)
    )

    row_number = F.row_number().over(
        Window.partitionBy(group_col, bucket_col).orderBy(key_hash, *key_cols)
    )
    numbered = bucketed.join(offsets, [group_col, bucket_col]).withColumn(
        output_col, F.col(offset_col) + row_number - 1
    )
    return numbered.select(
        *(f"`{column}`" for column in df.drop(output_col).columns), output_col
    )
