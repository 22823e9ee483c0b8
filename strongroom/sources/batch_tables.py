"""Crash-safe Parquet tables with atomic batch commits.

Each batch is a regular Spark write to its own folder, followed by a commit marker::

    <table>/batch=<name>/[part=<partition>/]*.parquet
    <table>/batch=<name>/_COMMITTED

Readers see only committed batches, so writes are atomic, and committed batches are immutable. A
rewrite batch lists the batches it replaces and supersedes them when it commits. No files are
renamed, so these guarantees also hold on object stores. Only one writer per table is supported
at a time.
"""

import json
import math
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strongroom.operators.versions import first_per_key
from strongroom.sources.files import Folder
from strongroom.sources.inputs import create_local_relation
from strongroom.sources.parquet import PARQUET_OPTIONS

COMMIT_MARKER = "_COMMITTED"
TARGET_FILE_BYTES = 128 << 20

_RETIRED, _LOADS = "_RETIRED", "_LOADS"
_REWRITE = "rewrite"
# Caps the file count of an appended batch at ceil(row_count / _ROWS_PER_FILE).
_ROWS_PER_FILE = 250_000


def format_load_batch_name(load_ts: datetime) -> str:
    """Return the batch name for a load. Names sort chronologically."""
    return f"{load_ts.year:04}{load_ts:%m%dT%H%M%S%f}"


def format_stream_batch_name(batch_id: int) -> str:
    """Return the batch name for a micro-batch. Names sort by batch ID."""
    return f"stream{batch_id:012}"


def _parse_partition_values(path: str) -> list[str]:
    """Parse the partition values from a relative path such as ``batch=7/part=2024-01``."""
    return [segment.partition("=")[2] for segment in path.split("/")]


class BatchTable:
    """A table stored as batches, optionally partitioned by a column expression."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._folder = Folder(spark, path)

    def _marked(self, pattern: str = "*") -> list[str]:
        return [
            _parse_partition_values(path)[0]
            for path in self._folder.glob(f"batch={pattern}/{COMMIT_MARKER}")
        ]

    def _retired(self, committed: Sequence[str]) -> set[str]:
        """Return the superseded batches. The latest rewrite holds the cumulative list."""
        latest = max(
            (batch for batch in committed if batch.startswith(_REWRITE)), default=None
        )
        return set(
            self._folder.read_text(f"batch={latest}/{_RETIRED}").split()
            if latest
            else ()
        )

    def batches(self) -> list[str]:
        """Return the sorted names of the active (committed and not superseded) batches."""
        committed = self._marked()
        return sorted(set(committed) - self._retired(committed))

    def history(self) -> set[str]:
        """Return all batch names ever committed, including superseded ones but not rewrites."""
        committed = self._marked()
        return {
            name
            for name in {*committed, *self._retired(committed)}
            if not name.startswith(_REWRITE)
        }

    def has_batch(self, batch: str) -> bool:
        """Return whether a batch was ever committed."""
        is_committed = self._folder.has(f"batch={batch}/{COMMIT_MARKER}")
        return is_committed or batch in self._retired(self._marked(f"{_REWRITE}*"))

    def partitions(self, batch: str = "*") -> set[str]:
        """Return the partitions written by one batch, or by all active batches by default."""
        return {partition for _, partition in self._written(batch)}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        return {name for (name,) in df.select(self.partition_by).distinct().collect()}

    def by_partition(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files. Large partitions are still split."""
        return df.withColumn("part", self.partition_by).hint("rebalance", "part")

    def file_sizes(self, batch: str) -> list[int]:
        """Return the size in bytes of each data file in a batch."""
        partition_glob = "" if self.partition_by is None else "part=*/"
        return self._folder.sizes(f"batch={batch}/{partition_glob}*.parquet")

    def write(self, batch: str, df: DataFrame) -> None:
        """Write and commit a batch idempotently, skipping it if already committed."""
        if not self.has_batch(batch):
            self._save(df, f"batch={batch}")
            self._commit(batch)

    def rewrite(self, batches: Collection[str], df: DataFrame) -> None:
        """Atomically replace ``batches`` with ``df``. Readers see the old or new data, never both.

        Superseded folders are deleted only if this run created them; the owner cleans up the rest.
        """
        committed = self._marked()
        superseded = self._retired(committed)
        batch = f"{_REWRITE}{len(superseded.union(committed)):012}"
        self._save(df, f"batch={batch}")
        self._folder.write_text(
            f"batch={batch}/{_RETIRED}", "\n".join(superseded.union(batches))
        )
        self._commit(batch)
        for old_batch in batches:
            self._folder.remove_if_own(f"batch={old_batch}")

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact small files to about ``target_file_bytes`` without changing the table's data."""
        small_batches = {}
        for batch in self.batches():
            sizes = self.file_sizes(batch)
            # Files cannot be merged across partitions, so partitioned tables use total batch size.
            num_files = max(len(sizes), 1) if self.partition_by is None else 1
            if sum(sizes) / num_files < target_file_bytes / 2:
                small_batches[batch] = sizes
        num_files = max(
            math.ceil(sum(map(sum, small_batches.values())) / target_file_bytes), 1
        )
        if num_files < sum(map(len, small_batches.values())):
            df = self._condensed(self.read_batches(small_batches))
            if self.partition_by is None:
                self.rewrite(small_batches, df.coalesce(num_files))
            elif len(small_batches) > 1:
                self.rewrite(small_batches, self.by_partition(df))

    def superseded_folders(self) -> list[str]:
        """List the batch folders that new readers no longer use, for the owner to clean up."""
        committed = self._marked()
        superseded = sorted(self._retired(committed).intersection(committed))
        return [f"{self._folder.path}/batch={batch}" for batch in superseded]

    def read_batches(self, batches: Iterable[str]) -> DataFrame:
        """Read the given committed batches exactly as stored."""
        return self._read(f"batch={batch}" for batch in batches)

    def _condensed(self, df: DataFrame) -> DataFrame:
        """Return the rows to retain during compaction."""
        return df

    def _save(self, df: DataFrame, folder: str, **partition_cols: Column) -> None:
        if self.partition_by is not None:
            partition_cols["part"] = self.partition_by
        self._folder.make(folder)
        writer = (
            df.selectExpr(*self.schema.names)
            .withColumns(partition_cols)
            .write.partitionBy(*partition_cols)
        )
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.options(**PARQUET_OPTIONS).parquet(f"{self._folder.path}/{folder}")

    def _commit(self, batch: str) -> None:
        self._folder.write_text(f"batch={batch}/{COMMIT_MARKER}")

    def _written(self, batch: str = "*") -> list[list[str]]:
        """Return the (batch, partition) pairs of active batches."""
        active_batches = set(self.batches())
        pairs = map(_parse_partition_values, self._folder.glob(f"batch={batch}/part=*"))
        return [pair for pair in pairs if pair[0] in active_batches]

    def _stored(self, partitions: Collection[str] | None) -> DataFrame:
        if partitions is None:
            return self.read_batches(self.batches())
        return self._read(
            f"batch={batch}/part={partition}"
            for batch, partition in self._written()
            if partition in partitions
        )

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self._folder.path}/{folder}" for folder in folders]
        if not paths:
            return create_local_relation(self.spark, [], self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


class AppendTable(BatchTable):
    """An append-only table, read as the union of its batches."""

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions. An unwritten table reads as empty."""
        return self._stored(partitions)

    def load_range(self, batch: str) -> list[datetime]:
        """Return a batch's min and max ``load_ts``, or [] if empty. Cached after the first scan."""
        stats_file = f"batch={batch}/{_LOADS}"
        if self._folder.has(stats_file):
            with suppress(json.JSONDecodeError):
                return list(
                    map(
                        datetime.fromisoformat,
                        json.loads(self._folder.read_text(stats_file)),
                    )
                )
        (bounds,) = (
            self.read_batches([batch])
            .selectExpr("min(load_ts)", "max(load_ts)")
            .collect()
        )
        bounds = list(filter(None, bounds))
        self._folder.write_text(
            stats_file, json.dumps([ts.isoformat() for ts in bounds])
        )
        return bounds

    def newest_load(self) -> datetime:
        """Return the table's high-water mark, or ``datetime.min`` if it is empty."""
        timestamps = (ts for batch in self.batches() for ts in self.load_range(batch))
        return max(timestamps, default=datetime.min)

    def create(self) -> None:
        """Create an empty table if no batch exists yet."""
        if not self.batches():
            self._commit("empty")

    def append(self, df: DataFrame) -> None:
        """Commit ``df`` as the next batch, with an auto-generated name.

        Appending an empty DataFrame to an existing table is a no-op.
        """
        history = self.history()
        batch = f"run{len(history):012}"
        if not history:
            self.write(batch, df)
            return
        try:
            if row_count := df.persist().count():
                self.write(batch, df.coalesce(math.ceil(row_count / _ROWS_PER_FILE)))
        finally:
            df.unpersist()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` as its only batch."""
        self._save(df, "", batch=F.lit("full"))
        self._commit("full")


class ChangeTable(BatchTable):
    """A merge-on-read table: batches hold only changed rows, and reads return the latest per key.

    The key must be non-null and determine the row's partition. ``compact`` merges the changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: Column | None = None,
    ):
        schema += ", change_no bigint, is_deleted boolean"
        super().__init__(spark, path, schema, partition_by)
        self.key = list(key)

    def _condensed(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.key, ["change_no DESC"])

    def read(
        self,
        partitions: Collection[str] | None = None,
        choose: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions.

        ``choose`` pre-filters on the key columns so that only matching rows are shuffled.
        """
        df = choose(self._stored(partitions))
        if len(self.history()) > 1:
            df = self._condensed(df)
        return df.filter("NOT is_deleted").selectExpr(*self.schema.names[:-2])

    def upsert(
        self, batch: str, df: DataFrame, instead_of: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, whose keys must be unique, and delete keys found only in ``instead_of``."""
        changes_df = df.withColumn("is_deleted", F.lit(False))
        if instead_of is not None:
            changes_df = changes_df.unionByName(
                instead_of.withColumn("is_deleted", F.lit(True))
            )
            changes_df = first_per_key(changes_df, self.key, ["is_deleted"])
        changes_df = changes_df.withColumn(
            "change_no", F.lit(len(self.history())).cast("bigint")
        )
        self.write(
            batch,
            changes_df if self.partition_by is None else self.by_partition(changes_df),
        )
