"""Stage an entity's raw rows for the vault by adding hash keys and partitioning them.

Every vault operation on an entity is scoped to one business key, so the partitioning strategy
depends on key skew:

* Without hot keys, rows are partitioned by hash key once. Building the hub, link and satellite,
  selecting the latest version and joining them then need no further shuffle.
* With a hot key (such as a null ID or a heavily duplicated row), no step may partition by the key
  alone. Each step pre-aggregates duplicate rows and shuffles on additional columns.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.hashing import hash_diff, hash_key, key_text
from strongroom.operators.combine import prefilter_by_keys
from strongroom.operators.expansion import explode_by_count
from strongroom.operators.hash_bytes import hashes_to_binary, hashes_to_hex
from strongroom.operators.skew import has_hot_key, with_duplicate_counts
from strongroom.operators.versions import first_per_key
from strongroom.plans.vault.entities import CUSTOMER, Entity

# Target rows per task for a shared load. The task count is capped at the shuffle partition count.
_ROWS_PER_TASK = 25_000
# The cap is exceeded if a task would otherwise sort more rows than this, to avoid spilling.
_MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Staged:
    """Staged rows from any number of loads of an entity's raw view.

    ``tasks`` is the number of hash key partitions, or ``None`` if it has not been fixed.
    """

    entity: Entity
    raw: DataFrame
    as_of: date
    is_skewed: bool
    is_keyed: bool = False
    tasks: int | None = None

    def keyed(self) -> DataFrame:
        """Return the raw rows with their hash key."""
        if self.is_keyed:
            return self.raw
        keyed_df = self.raw.withColumn(self.entity.hk, hash_key(self.entity.key))
        return keyed_df if self.is_skewed else keyed_df.repartition(self.entity.hk)

    @contextmanager
    def shared(self, row_count: int) -> Iterator["Staged"]:
        """Cache the rows so all tables built within the context share one read and shuffle.

        The hash key is recomputed after the shuffle, as it would nearly double each shuffled row.
        """
        df = self.raw
        hk = hash_key(self.entity.key)
        num_tasks = None
        if not self.is_skewed:
            shuffle_partitions = int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            num_tasks = min(row_count // _ROWS_PER_TASK + 1, shuffle_partitions)
            num_tasks = max(row_count // _MAX_ROWS_PER_TASK + 1, num_tasks)
            df = df.repartition(num_tasks, hk)
        df = df.withColumn(self.entity.hk, hk)
        try:
            yield replace(self, raw=df.persist(), is_keyed=True, tasks=num_tasks)
        finally:
            df.unpersist()

    def known(self, history_df: DataFrame, row_count: int) -> DataFrame:
        """Return distinct history rows that may match a staged key, partitioned like the load."""
        hk = self.entity.hk
        filtered_df = prefilter_by_keys(
            history_df, self.keyed().select(hk), row_count, self.tasks or 1
        )
        df = hashes_to_binary(filtered_df).distinct()
        return hashes_to_hex(
            df.repartition(self.tasks, F.hex(hk)) if self.tasks else df
        )

    def pairs(self) -> DataFrame:
        """Return the earliest row for each (business key, customer) pair, with ``customer_hk``."""
        keyed_df = self.keyed().withColumn("customer_text", key_text(CUSTOMER.key))
        pairs_df = first_per_key(
            keyed_df, [self.entity.hk, "customer_text"], self.entity.earliest
        )
        return pairs_df.withColumn(CUSTOMER.hk, hash_key("customer_text"))

    def owners(self) -> DataFrame:
        """Return the links with the hub's business key value in one pass. Assumes no hot keys."""
        hk = self.entity.hk
        key = self.entity.key
        order_by = ", ".join(self.entity.earliest)
        business_key_expr = (
            f"first({key}) OVER (PARTITION BY {hk} ORDER BY {order_by}) AS {key}"
        )
        return self.pairs().selectExpr(hk, CUSTOMER.hk, business_key_expr)

    def states(self) -> DataFrame:
        """Return cleaned rows with ``hash_diff``; ``copies`` counts any collapsed duplicates."""
        entity = self.entity
        columns = [entity.hk, *entity.attributes, "record_source", "load_ts"]
        cleaned_df = entity.clean(self.keyed(), self.as_of).selectExpr(*columns)
        counted_df = with_duplicate_counts(cleaned_df, combine=self.is_skewed)
        return counted_df.withColumn("hash_diff", hash_diff(*entity.tracked))

    def one_state_per_load(self) -> DataFrame:
        """Deduplicate to the row with the smallest ``hash_diff`` for each key and load."""
        deduplicated_df = first_per_key(
            self.states(), [self.entity.hk, "load_ts"], ["hash_diff"]
        )
        return deduplicated_df.withColumn("copies", F.expr("1L"))

    def versions(self) -> DataFrame:
        """Return the states not seen in an earlier load, with their ``copies`` counts."""
        states_df = (
            self.one_state_per_load() if self.entity.one_per_load else self.states()
        )
        first_load_expr = (
            f"min(load_ts) OVER (PARTITION BY {self.entity.hk}, hash_diff)"
        )
        flagged_df = states_df.selectExpr("*", f"load_ts = {first_load_expr} AS is_new")
        return flagged_df.filter("is_new").drop("is_new")

    def one_row_per_copy(self, states_df: DataFrame) -> DataFrame:
        """Expand collapsed duplicates back into individual rows."""
        return (
            explode_by_count(states_df, "copies", "copy_no")
            if self.is_skewed
            else states_df
        )


def stage(entity: Entity, raw: DataFrame, as_of: date) -> Staged:
    """Stage raw rows, sampling the business keys for skew to choose a partitioning strategy."""
    return Staged(entity, raw, as_of, has_hot_key(raw, key_text(entity.key)))
