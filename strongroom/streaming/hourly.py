"""Running transaction volumes per hour and currency."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.calendar import start_of_hour
from strongroom.functions.money import currency_code, total
from strongroom.operators.combine import with_keys
from strongroom.plans.base import reporting_date
from strongroom.plans.vault.entities import TRANSACTION
from strongroom.sources.batch_tables import AppendTable, BatchTable, ChangeTable
from strongroom.streaming.jobs import Period, TimePartitionedJob, append_unseen_rows


class HourlyVolumes(TimePartitionedJob):
    """Aggregate deduplicated transaction versions by event hour, with no cutoff for late data."""

    name = "transaction_hourly"

    def __init__(self, spark: SparkSession, root: str, period: Period = "day"):
        super().__init__(spark, root, period)
        self.versions = AppendTable(
            spark,
            f"{self.folder}/versions",
            "transaction_hk string, hash_diff string, hour_start timestamp_ntz, "
            "currency_code string, trans_amount decimal(18,2)",
            self.period_of("hour_start"),
        )
        self.hours = ChangeTable(
            spark,
            f"{self.folder}/hours",
            "hour_start timestamp_ntz, currency_code string, version_count bigint, "
            "unpriced_count bigint, amount_total decimal(38,2), max_amount decimal(18,2)",
            ["hour_start", "currency_code"],
            self.period_of("hour_start"),
        )

    def tables(self) -> list[BatchTable]:
        return [self.versions, self.hours]

    def prepare(self, raw: DataFrame) -> DataFrame:
        cleaned = TRANSACTION.clean(raw, reporting_date(self.spark))
        versions = TRANSACTION.with_hashes(cleaned).select(
            "transaction_hk",
            "hash_diff",
            start_of_hour("trans_timestamp").alias("hour_start"),
            currency_code("currency").alias("currency_code"),
            "trans_amount",
        )
        return versions.filter("hour_start IS NOT NULL")

    def apply(self, rows: DataFrame, batch: str) -> None:
        new_versions = append_unseen_rows(
            self.versions, batch, rows, ["transaction_hk", "hash_diff"]
        )
        increments = new_versions.selectExpr(
            "hour_start",
            "currency_code",
            "1L AS version_count",
            "bigint(trans_amount IS NULL) AS unpriced_count",
            "trans_amount AS amount_total",
            "trans_amount AS max_amount",
        )
        key_filter = partial(
            with_keys,
            keys=new_versions.select(self.hours.key),
            key_count=new_versions.count(),
        )
        updated_totals = (
            self.hours.read(self.versions.partitions(batch), key_filter)
            .unionByName(increments)
            .groupBy("hour_start", "currency_code")
            .agg(
                F.expr("sum(version_count) AS version_count"),
                F.expr("sum(unpriced_count) AS unpriced_count"),
                total("amount_total").alias("amount_total"),
                F.expr("max(max_amount) AS max_amount"),
            )
        )
        self.hours.upsert(batch, updated_totals)

    def result(self) -> DataFrame:
        return self.hours.read()
