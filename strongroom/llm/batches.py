"""Running NumPy and Arrow code inside Spark tasks, on batches of a bounded size."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The columns of a result batch, in the order of its schema: lists, NumPy arrays or Arrow arrays.
Columns = Sequence[Sequence]
Batches = Iterable[pa.RecordBatch]

TEXT_BYTES_PER_BATCH = 4 << 20


def ship_library_to_workers(spark: SparkSession) -> None:
    """Let Python workers import this library from a checkout, as well as from an installation."""
    root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    paths = list(filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)))
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut a sequence into runs whose sizes add up to less than ``limit`` plus their last one."""
    run = (np.cumsum(sizes) - sizes) // limit
    return pairwise([*np.flatnonzero(np.diff(run, prepend=-1)).tolist(), len(sizes)])


def rebatch_by_text_size(batches: Batches) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``TEXT_BYTES_PER_BATCH``, none of them empty."""
    for batch in batches:
        sizes = np.zeros(len(batch), np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in split_ranges_by_size(sizes, TEXT_BYTES_PER_BATCH):
            yield batch[start:end]


def map_partitions(
    rows: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Pass the batches of each partition through ``work``, whose name the query plan shows."""
    ship_library_to_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)


def map_batches(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Pass rows through ``work`` a little text at a time."""

    def run(batches: Batches) -> Iterator[Columns]:
        return map(work, rebatch_by_text_size(batches))

    run.__name__ = work.__name__
    return map_partitions(rows, run, schema)


def sum_batch_counts(
    rows: DataFrame,
    count: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """The sum of a table of counts over all batches. Only the cells of ``shape`` are collected."""

    def subtotals(batches: Batches) -> Iterator[Columns]:
        total = sum(map(count, batches), np.zeros(shape, np.int64)).ravel()
        yield np.flatnonzero(total), total[total != 0]

    cells = map_partitions(rows, subtotals, "cell long, n long")
    cells = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(shape, np.int64)
    table.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return table


def list_array(values: np.ndarray, lengths: Sequence[int]) -> pa.ListArray:
    """An array column that deals ``values`` out to rows of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """An array column with one row for each row of a matrix."""
    return list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_matrix(column: pa.ListArray) -> np.ndarray:
    """The matrix of an array column whose rows, one at least, are equally long."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
