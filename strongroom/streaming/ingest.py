"""Streaming ingestion into the raw layer and the vault."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from strongroom.plans.raw.views import build_typed_view
from strongroom.plans.vault.entities import Entity
from strongroom.plans.vault.loading import append_new_rows
from strongroom.plans.vault.staging import stage
from strongroom.plans.vault.tables import Hub, Link, Satellite
from strongroom.plans.warehouse import StoredWarehouse
from strongroom.sources.batch_tables import BatchTable
from strongroom.sources.catalog import Extract
from strongroom.sources.inputs import create_local_relation
from strongroom.streaming.jobs import MicroBatchJob, StreamJob


class RawIngest(StreamJob):
    """Append typed rows to a Parquet table using Spark's exactly-once file sink."""

    def __init__(self, spark: SparkSession, root: str, extract: Extract):
        self.name = extract.view
        super().__init__(spark, root)
        self.schema = build_typed_view(
            create_local_relation(spark, [], extract.schema), extract
        ).schema

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/rows"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/rows")


class VaultIngest(MicroBatchJob):
    """Load an entity's hub, link and satellite from a stream that arrives in load order.

    A load may span batches, so duplicates within a load are indistinguishable from redeliveries.
    The satellite therefore stores each version once, which also makes batch replay idempotent.
    """

    def __init__(self, spark: SparkSession, root: str, entity: Entity):
        self.name = f"{entity.name}_vault"
        super().__init__(spark, root)
        self.entity = entity
        self.warehouse = StoredWarehouse(spark, root)
        self._definitions = (
            Hub(entity),
            Link(entity),
            Satellite(entity, keep_repeats=False),
        )

    def tables(self) -> list[BatchTable]:
        return [self.warehouse.vault_table(table.name) for table in self._definitions]

    def prepare(self, raw: DataFrame) -> DataFrame:
        return self.warehouse.without_withdrawn(raw)

    def apply(self, rows: DataFrame, batch: str) -> None:
        target_tables = {
            table: self.warehouse.vault_table(table.name) for table in self._definitions
        }
        with self.warehouse.loading([table.name for table in target_tables]):
            append_new_rows(
                stage(self.entity, rows, self.warehouse.as_of),
                rows.count(),
                target_tables,
            )

    def result(self) -> DataFrame:
        return self.warehouse.vault_table(self.entity.satellite).read()
