"""Data Vault hub, link and satellite definitions.

Each definition processes any number of loads in a single pass and returns the same rows as
applying those loads sequentially to an empty table.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from strongroom.functions.hashing import hash_key
from strongroom.operators.combine import unseen, find_new_rows_copartitioned
from strongroom.operators.versions import first_per_key
from strongroom.plans.vault.entities import CUSTOMER, ENTITIES, OWNED_ENTITIES, Entity
from strongroom.plans.vault.staging import Staged
from strongroom.sources.inputs import Columns, to_ddl_schema


class VaultTable(ABC):
    """Base vault table definition. ``identity`` lists the hash columns used to detect new rows."""

    def __init__(
        self, entity: Entity, name: str, identity: list[str], columns: Columns
    ):
        self.entity = entity
        self.name = name
        self.identity = identity
        self.columns = {
            **columns,
            "record_source": "string",
            "load_ts": "timestamp_ntz",
        }

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return to_ddl_schema(self.columns)

    def rows(self, staged: Staged) -> DataFrame:
        """Return the rows to insert on an initial load into an empty table."""
        return self._as_stored(staged, self._select(staged))

    def additions(
        self, staged: Staged, row_count: int, existing_df: DataFrame
    ) -> DataFrame:
        """Return the rows to append to ``existing_df``, given ``row_count`` staged rows.

        Existing rows that cannot match a staged key are filtered out before the shuffle.
        """
        return self.beyond(
            staged, staged.known(existing_df.select(self.identity), row_count)
        )

    def beyond(self, staged: Staged, existing_keys_df: DataFrame) -> DataFrame:
        """Return the rows to insert, excluding the existing keys found by ``Staged.known``."""
        df = self._select(staged)
        if not staged.tasks:
            df = unseen(df, existing_keys_df, self.identity)
        elif self.identity == [self.entity.hk]:
            df = unseen(df, existing_keys_df.hint("merge"), self.identity)
        else:
            df = find_new_rows_copartitioned(df, existing_keys_df, self.identity)
        return self._as_stored(staged, df)

    def _as_stored(self, staged: Staged, df: DataFrame) -> DataFrame:
        if "copies" in df.columns:
            df = staged.one_row_per_copy(df)
        return df.selectExpr(*self.columns)

    @abstractmethod
    def _select(self, staged: Staged) -> DataFrame:
        """Return rows with at least the table's columns, plus ``copies`` if duplicates can occur."""


class Hub(VaultTable):
    """One row per business key, formatted as in its first load. Null keys share one row."""

    def __init__(self, entity: Entity):
        columns = dict.fromkeys([entity.hk, entity.key], "string")
        super().__init__(entity, entity.hub, [entity.hk], columns)

    def _select(self, staged: Staged) -> DataFrame:
        return first_per_key(staged.keyed(), self.identity, self.entity.earliest)


class Link(VaultTable):
    """One row per (customer, business key) pair, including unknown and null customers.

    Values containing the separator can cause a link hash collision between two pairs. Both rows
    are kept, within a load or across loads, and the data tests report the collision.
    """

    def __init__(self, entity: Entity):
        hub_keys = [CUSTOMER.hk, entity.hk]
        columns = dict.fromkeys([f"{entity.link}_hk", *hub_keys], "string")
        super().__init__(entity, entity.link, hub_keys, columns)

    def _select(self, staged: Staged) -> DataFrame:
        link_hk = hash_key("customer_text", self.entity.key)
        return staged.pairs().withColumn(f"{self.name}_hk", link_hk)


class Satellite(VaultTable):
    """Attribute history of an entity. Reverting to an earlier state does not add a version.

    Duplicates within a load are preserved unless ``keep_repeats`` is False.
    """

    def __init__(self, entity: Entity, keep_repeats: bool = True):
        identity = [entity.hk, "hash_diff"]
        columns = {**dict.fromkeys(identity, "string"), **entity.attributes}
        super().__init__(entity, entity.satellite, identity, columns)
        self.keep_repeats = keep_repeats

    def _select(self, staged: Staged) -> DataFrame:
        if self.keep_repeats:
            return staged.versions()
        order_by = ["load_ts", *self.entity.attributes]
        return first_per_key(staged.states(), self.identity, order_by).drop("copies")


VAULT_TABLES: dict[str, VaultTable] = {
    table.name: table
    for table in (
        *map(Hub, ENTITIES),
        *map(Link, OWNED_ENTITIES),
        *map(Satellite, ENTITIES),
    )
}


def get_entity_tables(entity: Entity) -> list[VaultTable]:
    """Return an entity's satellite, link and hub, largest first."""
    return [
        table for table in reversed(VAULT_TABLES.values()) if table.entity is entity
    ]
