"""Warehouse implementations: derived on demand from the extracts, or persisted as Parquet."""

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strongroom.concurrency import map_concurrently
from strongroom.functions.hashing import hash_key, key_text
from strongroom.functions.literals import sql_list
from strongroom.operators.combine import union_tables
from strongroom.operators.hash_bytes import hashes_to_binary, hashes_to_hex
from strongroom.operators.profiling import summarise_tables
from strongroom.operators.skew import KeySample, sample_keys, with_duplicate_counts
from strongroom.plans.base import Warehouse
from strongroom.plans.mart.dimensions import DIMENSIONS
from strongroom.plans.mart.facts import FACTS, FACTS_BY_MONTH
from strongroom.plans.raw.ingest import get_raw_table
from strongroom.plans.raw.views import RAW_VIEWS, clean_text, build_typed_view
from strongroom.plans.vault.entities import CUSTOMER, ENTITIES, Entity
from strongroom.plans.vault.staging import Staged
from strongroom.plans.vault.tables import VAULT_TABLES, get_entity_tables
from strongroom.sources.batch_tables import AppendTable, format_load_batch_name
from strongroom.sources.catalog import EXTRACTS
from strongroom.sources.files import Folder
from strongroom.sources.parquet import PARQUET_OPTIONS
from strongroom.sources.scratch import materialise, new_scratch_folder

MART_TABLES = DIMENSIONS | FACTS
LAYERS = {
    "raw": list(EXTRACTS),
    "curated": list(VAULT_TABLES),
    "mart": list(MART_TABLES),
}

_LOADING_FILE = "curated/_LOADING"
_WITHDRAWN_FOLDER = "withdrawn/loads"
_SCHEMA_FILE = "_SCHEMA"


class DerivedWarehouse(Warehouse):
    """Exposes each table as a lazy plan over the extracts in ``source_dir``, without writing it.

    ``given`` maps table names to DataFrames that override their definitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        as_of: date | None = None,
        given: Mapping[str, DataFrame] | None = None,
    ):
        super().__init__(spark, as_of)
        self.source_dir = source_dir
        self._plans = dict(given or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._plans:
            self._plans[table] = self._derive(table)
        return self._plans[table]

    def write_down(self, table: str, *columns: str) -> None:
        self._plans[table] = materialise(self[table].select(*columns), table)

    def over_vault(self, build_report: Callable[[Warehouse], DataFrame]) -> DataFrame:
        staged_loads = map_concurrently(
            self.spark,
            lambda entity: self._stage(entity).shared(self[entity.raw].count()),
            ENTITIES,
        )
        with ExitStack() as stack:
            vault = {
                table.name: table.rows(staged)
                for staged in map(stack.enter_context, staged_loads)
                for table in get_entity_tables(staged.entity)
            }
            warehouse = DerivedWarehouse(
                self.spark, self.source_dir, self.as_of, vault | self._plans
            )
            return materialise(build_report(warehouse), "report")

    def _derive(self, table: str) -> DataFrame:
        if extract := EXTRACTS.get(table):
            return clean_text(extract.read(self.spark, self.source_dir), extract)
        if extract := RAW_VIEWS.get(table):
            return build_typed_view(self[extract.name], extract)
        if definition := VAULT_TABLES.get(table):
            return definition.rows(self._stage(definition.entity))
        return MART_TABLES[table](self)

    def _stage(self, entity: Entity) -> Staged:
        return Staged(entity, self[entity.raw], self.as_of, self.is_skewed(entity))

    def _sample_keys(self, entity: Entity) -> KeySample:
        return sample_keys(self[entity.raw], key_text(entity.key))

    def sample_customers(self, entity: Entity) -> KeySample:
        return sample_keys(self[entity.raw], hash_key(CUSTOMER.key))

    def versions(self, entity: Entity) -> DataFrame:
        return self._stage(entity).versions()

    def states(self, entity: Entity) -> DataFrame:
        return entity.clean(self[entity.raw], self.as_of)

    def owners(self, entity: Entity) -> DataFrame:
        return (
            super().owners(entity)
            if self.is_skewed(entity)
            else self._stage(entity).owners()
        )


class StoredWarehouse(Warehouse):
    """A warehouse persisted in the ``raw``, ``curated`` and ``mart`` folders under ``root``.

    ``root`` defaults to a new folder in the cluster's scratch space.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, as_of: date | None = None
    ):
        super().__init__(spark, as_of)
        self.root = root or new_scratch_folder(spark, "warehouse")
        self.raw_zone = f"{self.root}/raw"

    def path(self, table: str) -> str:
        """Return the storage path of a table."""
        if table in EXTRACTS:
            return EXTRACTS[table].folder(self.raw_zone)
        return f"{self.root}/{get_table_layer(table)}/{table}"

    def vault_table(self, table: str) -> AppendTable:
        """Return the append-only table backing a hub, link or satellite."""
        return AppendTable(self.spark, self.path(table), VAULT_TABLES[table].schema)

    def tables(self) -> list[str]:
        """List the tables written so far, followed by their typed views."""
        root = Folder(self.spark, self.root)
        folders = [*root.glob("raw/*/*"), *root.glob("curated/*"), *root.glob("mart/*")]
        existing = {folder.rpartition("/")[2] for folder in folders}
        stored = [
            table for tables in LAYERS.values() for table in tables if table in existing
        ]
        return stored + [
            view for view, extract in RAW_VIEWS.items() if extract.name in existing
        ]

    def has_vault(self) -> bool:
        """Return whether every hub, link and satellite has been loaded at least once."""
        return all(self.vault_table(table).batches() for table in VAULT_TABLES)

    def __getitem__(self, table: str) -> DataFrame:
        if extract := RAW_VIEWS.get(table):
            return build_typed_view(self[extract.name], extract)
        if table in MART_TABLES:
            return self.with_months(table).drop("month_id")
        return self._loaded(table).read()

    def with_months(self, table: str) -> DataFrame:
        """Read a mart table, keeping any ``month_id`` column (e.g. 202403) for partition pruning."""
        folder = Folder(self.spark, self.path(table))
        reader = self.spark.read
        if table in FACTS_BY_MONTH and folder.has(_SCHEMA_FILE):
            reader = reader.schema(
                StructType.fromJson(json.loads(folder.read_text(_SCHEMA_FILE)))
            )
        return reader.parquet(folder.path)

    def _batches(self, table: str) -> AppendTable:
        if extract := EXTRACTS.get(table):
            return get_raw_table(self.spark, self.raw_zone, extract)
        return self.vault_table(table)

    def _loaded(self, table: str) -> AppendTable:
        batch_table = self._batches(table)
        if not batch_table.batches():
            raise FileNotFoundError(f"{table} has not been loaded in {self.root}")
        return batch_table

    def _delivered_on(
        self, entity: Entity, start_date: date, end_date: date
    ) -> DataFrame:
        extract = RAW_VIEWS[entity.raw]
        raw_table = self._loaded(extract.name)
        days = {
            day
            for day in raw_table.partitions()
            if str(start_date) <= day <= str(end_date)
        }
        return build_typed_view(raw_table.read(days), extract)

    def _sample_keys(self, entity: Entity) -> KeySample:
        tables = (
            table for table in (entity.satellite, entity.link) if table in VAULT_TABLES
        )
        keys_df = union_tables(
            self.vault_table(table).read().select(entity.hk) for table in tables
        )
        return sample_keys(keys_df, keys_df[entity.hk])

    def sample_customers(self, entity: Entity) -> KeySample:
        link_df = self[entity.link]
        return sample_keys(link_df, link_df[CUSTOMER.hk])

    def versions(self, entity: Entity) -> DataFrame:
        return with_duplicate_counts(self[entity.satellite], combine=False)

    def by_key(self, entity: Entity, df: DataFrame) -> DataFrame:
        if self.is_skewed(entity):
            return df
        return hashes_to_hex(hashes_to_binary(df).repartition(F.hex(entity.hk)))

    def _loading(self) -> set[str]:
        root = Folder(self.spark, self.root)
        return set(
            root.read_text(_LOADING_FILE).splitlines()
            if root.has(_LOADING_FILE)
            else ()
        )

    @contextmanager
    def loading(self, tables: Collection[str]) -> Iterator[None]:
        """Mark vault table loads as in progress. The marker remains if the run is interrupted."""
        root = Folder(self.spark, self.root)
        root.write_text(_LOADING_FILE, "\n".join(self._loading().union(tables)))
        yield
        root.write_text(_LOADING_FILE, "\n".join(self._loading().difference(tables)))

    def require_finished_loads(self) -> None:
        if tables := self._loading():
            raise RuntimeError(f"finish loading {', '.join(sorted(tables))} first")

    def mark_withdrawn(self, load_ts: datetime) -> None:
        """Mark a load as withdrawn, excluding it from future vault loads."""
        Folder(self.spark, f"{self.root}/{_WITHDRAWN_FOLDER}").write_text(
            format_load_batch_name(load_ts)
        )

    def withdrawn_loads(self) -> list[datetime]:
        """Return the timestamps of loads withdrawn from the vault, oldest first."""
        names = Folder(self.spark, f"{self.root}/{_WITHDRAWN_FOLDER}").glob("*")
        return [datetime.strptime(name, "%Y%m%dT%H%M%S%f") for name in names]

    def without_withdrawn(self, df: DataFrame) -> DataFrame:
        """Filter out rows from withdrawn loads."""
        withdrawn = self.withdrawn_loads()
        return df.filter(f"load_ts NOT IN {sql_list(withdrawn)}") if withdrawn else df

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite an entire table with ``df``."""
        if table not in MART_TABLES:
            self._batches(table).replace(df)
        elif table in FACTS_BY_MONTH:
            df = df.selectExpr("*", "int(date_id div 100) AS month_id")
            writer = df.write.partitionBy("month_id").option(
                "partitionOverwriteMode", "static"
            )
            writer.mode("overwrite").options(**PARQUET_OPTIONS).parquet(
                self.path(table)
            )
            # Save the schema: an empty partitioned table has no data files to infer it from.
            Folder(self.spark, self.path(table)).write_text(
                _SCHEMA_FILE, df.schema.json()
            )
        else:
            df.write.mode("overwrite").options(**PARQUET_OPTIONS).parquet(
                self.path(table)
            )

    def copy_from(self, source: Warehouse, tables: Iterable[str]) -> None:
        """Overwrite the given tables with their contents from another warehouse."""
        map_concurrently(
            self.spark, lambda table: self.replace(table, source[table]), tables
        )


def open_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Open the warehouse stored in a folder, or fall back to deriving one from its extracts."""
    stored = StoredWarehouse(spark, folder)
    return stored if stored.tables() else DerivedWarehouse(spark, folder)


def get_table_layer(table: str) -> str:
    """Return the layer that a table belongs to."""
    for layer, tables in LAYERS.items():
        if table in tables:
            return layer
    raise KeyError(f"the warehouse has no table {table}")


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return ``layer``, ``table_name`` and ``row_count`` for every table."""
    labels = [(layer, table) for layer, tables in LAYERS.items() for table in tables]
    dfs = map_concurrently(
        warehouse.spark, lambda label: warehouse[label[1]].select(), labels
    )
    return summarise_tables(["layer", "table_name"], dict(zip(labels, dfs)))
