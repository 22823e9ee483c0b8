"""Explode count columns into rows.

Each count is split into chunks that are repartitioned evenly before being exploded. Only the chunk
rows are shuffled, a huge count is spread across all tasks, and arrays grow only with its square root.
"""

from pyspark.sql import DataFrame

MIN_CHUNK_ROWS = 1000
MAX_TASK_ROWS = 5_000_000


def sum_row_counts(df: DataFrame, *count_cols: str) -> int:
    """Return the total number of rows that the count columns would explode into."""
    row_count_expr = " + ".join(
        f"greatest(bigint({count_col}), 0)" for count_col in count_cols
    )
    return df.selectExpr(f"coalesce(sum({row_count_expr}), 0)").collect()[0][0]


def explode_by_count(
    df: DataFrame, count_col: str, index_col: str, expected_rows: int | None = None
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Null, zero and negative counts produce no rows, and there is no upper limit. Partitions are sized
    for ``expected_rows``. Without it, Spark sizes them by the chunk rows, which suits counts near 1.
    """
    chunk_size = f"greatest({MIN_CHUNK_ROWS}, ceil(sqrt(_count)))"
    counts = df.selectExpr("*", f"bigint({count_col}) AS _count").filter("_count > 0")
    chunks = counts.selectExpr(
        "*", f"explode(sequence(1L, _count, {chunk_size})) AS _first"
    )
    if expected_rows is None:
        repartitioned = chunks.hint("rebalance")
    else:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        repartitioned = chunks.repartition(
            max(parallelism, expected_rows // MAX_TASK_ROWS + 1)
        )
    indices = f"sequence(_first, least(_first + {chunk_size} - 1, _count))"
    return repartitioned.selectExpr(
        "* EXCEPT (_count, _first)", f"explode({indices}) AS {index_col}"
    )
