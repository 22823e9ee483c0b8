"""The warehouse interface used by table definitions and reports."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date, datetime
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.literals import sql_literal
from strongroom.operators.hash_bytes import hashes_to_binary, hashes_to_hex
from strongroom.operators.skew import KeySample, skew_join
from strongroom.plans.vault.entities import CUSTOMER, ENTITIES, Entity

AS_OF_SETTING = "spark.strongroom.asOf"


def reporting_date(spark: SparkSession) -> date:
    """Return the session's reporting date. No job reads the system clock, so runs are reproducible."""
    return date.fromisoformat(spark.conf.get(AS_OF_SETTING, "2025-01-01"))


class Warehouse(ABC):
    """Provides access to the tables of every layer by name, regardless of their source."""

    def __init__(self, spark: SparkSession, as_of: date | None = None):
        self.spark = spark
        self.as_of = as_of or reporting_date(spark)
        self._samples: dict[str, KeySample] = {}
        self._sampling = {entity.name: Lock() for entity in ENTITIES}

    @abstractmethod
    def __getitem__(self, table: str) -> DataFrame:
        """Return a table or view, such as ``base_card``, ``raw_card``, ``hub_card`` or ``dim_branch``."""

    @abstractmethod
    def versions(self, entity: Entity) -> DataFrame:
        """Return the entity's satellite, where duplicates may be collapsed and counted in ``copies``."""

    def states(self, entity: Entity) -> DataFrame:
        """Return each state of the entity's tracked attributes at least once, using the cheapest plan."""
        return self.versions(entity)

    def owners(self, entity: Entity) -> DataFrame:
        """Return each link's entity hash key and ``customer_hk``, with the business key from the hub."""
        links = self.by_key(
            entity, self[entity.link].selectExpr(entity.hk, "customer_hk")
        )
        hub = self.by_key(entity, self[entity.hub].selectExpr(entity.hk, entity.key))
        return self.join_by_key(entity, links, hub)

    def orphan_links(self, entity: Entity) -> DataFrame:
        """Return the ``customer_hk`` of each link whose customer is missing from the customer hub."""
        links, customers = (
            hashes_to_binary(self[t].select(CUSTOMER.hk))
            for t in (entity.link, CUSTOMER.hub)
        )
        return hashes_to_hex(links.join(customers, CUSTOMER.hk, "left_anti"))

    def delivered(
        self, entity: Entity, start_ts: datetime, end_ts: datetime = datetime.max
    ) -> DataFrame:
        """Return the rows of the entity's raw view loaded from ``start_ts`` to ``end_ts``, inclusive."""
        load_filter = (
            f"load_ts BETWEEN {sql_literal(start_ts)} AND {sql_literal(end_ts)}"
        )
        return self._delivered_on(entity, start_ts.date(), end_ts.date()).filter(
            load_filter
        )

    def _delivered_on(
        self, entity: Entity, start_date: date, end_date: date
    ) -> DataFrame:
        """Return the raw rows loaded in a date range; rows from other dates may be included."""
        return self[entity.raw]

    def key_sample(self, entity: Entity) -> KeySample:
        """Return the entity's most frequent business keys, sampled once per warehouse and cached."""
        with self._sampling[entity.name]:
            if entity.name not in self._samples:
                self._samples[entity.name] = self._sample_keys(entity)
        return self._samples[entity.name]

    def is_skewed(self, entity: Entity) -> bool:
        """Return whether the entity has a hot business key."""
        return bool(self.key_sample(entity).salts)

    @abstractmethod
    def _sample_keys(self, entity: Entity) -> KeySample:
        """Sample the entity's business keys."""

    @abstractmethod
    def sample_customers(self, entity: Entity) -> KeySample:
        """Sample the ``customer_hk`` of the entity's rows."""

    def by_key(self, entity: Entity, df: DataFrame) -> DataFrame:
        """Partition vault table rows by hash key, unless already partitioned by it or a key is hot."""
        return df

    def join_by_key(
        self, entity: Entity, left: DataFrame, right: DataFrame
    ) -> DataFrame:
        """Join rows from two of an entity's vault tables on its hash key.

        Unless a key is hot, inputs already partitioned by it are sort-merge joined without a shuffle.
        """
        if self.is_skewed(entity):
            return skew_join(left, right, entity.hk)
        return left.join(right.hint("merge"), entity.hk)

    def write_down(self, table: str, *columns: str) -> None:
        """Materialise a table unless already stored; afterwards it may contain only ``columns``."""

    def over_vault(self, report: Callable[["Warehouse"], DataFrame]) -> DataFrame:
        """Run a report on the whole vault. If the vault is derived, each entity is shuffled once."""
        return report(self)

    def require_finished_loads(self) -> None:
        """Raise an error if a load may have been applied to only some of the vault's tables."""

    def expose(self, table: str) -> DataFrame:
        """Register a table as a temporary view of the same name for ``spark.sql``, and return it."""
        df = self[table]
        df.createOrReplaceTempView(table)
        return df
