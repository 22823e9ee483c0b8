"""Base classes and helpers for streaming jobs with checkpointing and idempotent batch replay."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strongroom.functions.literals import sql_literal
from strongroom.operators.combine import unseen, with_keys
from strongroom.sources.batch_tables import (
    AppendTable,
    BatchTable,
    format_stream_batch_name,
)

Period = Literal["month", "day"]

# Number of micro-batches between compactions of a job's tables.
COMPACT_EVERY = 50

_PERIOD_WIDTHS = {"month": len("yyyy-MM"), "day": len("yyyy-MM-dd")}


class StreamJob(ABC):
    """Base class for jobs that maintain tables under a warehouse root from a stream of raw rows."""

    name: str

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = f"{root}/streams/{self.name}"

    @abstractmethod
    def sink(self, stream: DataFrame) -> DataStreamWriter:
        """Return the stream writer for the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint and run at an interval (e.g. ``1 minute``) or until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.sink(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class MicroBatchJob(StreamJob):
    """A job that commits each micro-batch to its tables under the batch ID.

    On restart, Spark replays the unfinished batch. Tables that already committed it skip the write.
    """

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)

    def process(self, raw: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""
        batch = format_stream_batch_name(batch_id)
        # A replayed batch reads back its earlier output, so that output must not be compacted yet.
        if batch_id % COMPACT_EVERY == 0 and not any(
            t.has_batch(batch) for t in self.tables()
        ):
            for table in self.tables():
                table.compact()
        rows = self.prepare(raw).persist()
        try:
            self.apply(rows, batch)
        finally:
            rows.unpersist()

    @abstractmethod
    def tables(self) -> list[BatchTable]:
        """Return the tables that the job writes."""

    def prepare(self, raw: DataFrame) -> DataFrame:
        """Apply row-level filters and projections. The result is cached while ``apply`` runs."""
        return raw

    @abstractmethod
    def apply(self, rows: DataFrame, batch: str) -> None:
        """Update the tables from the prepared rows, committing under the given batch name."""


class TimePartitionedJob(MicroBatchJob):
    """A job whose tables are partitioned by the month or day of the event time.

    Each granularity has its own directory and checkpoint, so the two layouts are never mixed.
    """

    def __init__(self, spark: SparkSession, root: str, period: Period):
        super().__init__(spark, root)
        self.folder += f"_by_{period}"
        self._width = _PERIOD_WIDTHS[period]

    def period_of(self, time: str) -> Column:
        """Return the partition value for a timestamp expression. Values sort chronologically."""
        clamped_time = f"least({time}, {sql_literal(datetime.max)})"
        return F.expr(f"left(string({clamped_time}), {self._width})")


def append_unseen_rows(
    table: AppendTable, batch: str, rows: DataFrame, identity: list[str]
) -> DataFrame:
    """Deduplicate the rows, append those not already in the table, and return them as stored.

    The ``identity`` columns must be non-null and determine the event time. A duplicate then falls
    in the same partition as its original, so only this batch's partitions are scanned, and only
    existing rows whose key hash matches an incoming row are shuffled.
    """
    existing = table.read(table.partitions_of(rows) if table.batches() else ())
    if table.batches():
        key_hash = F.xxhash64(*identity).alias("digest")
        existing = with_keys(
            existing.select("*", key_hash), rows.select(key_hash), rows.count()
        )
    table.write(
        batch,
        table.by_partition(unseen(rows.dropDuplicates(identity), existing, identity)),
    )
    return table.read_batches([batch])


def build_customer_time_filter(
    rows: DataFrame, time: str, range_condition: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that restricts a table to the customers in ``rows`` and a time range for each.

    ``range_condition`` is a SQL predicate on ``first_time`` and ``last_time``, a customer's earliest
    and latest timestamps in ``rows``. The filter accepts any table with a ``customer_number``.
    """
    time_ranges = rows.groupBy(F.expr("customer_number AS touched")).agg(
        F.expr(f"min({time}) AS first_time"), F.expr(f"max({time}) AS last_time")
    )
    # As in ``skew_join``, the hash lets Spark split a skewed customer key if the batch is large.
    same_customer = (
        "customer_number = touched AND hash(customer_number) = hash(touched)"
    )
    join_condition = F.expr(f"{same_customer} AND {range_condition}")
    return partial(
        with_keys, keys=time_ranges, key_count=rows.count(), on=join_condition
    )
