"""Jobs that build a complete warehouse."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from strongroom.plans.base import reporting_date
from strongroom.plans.runs.backfill import backfill, compute_entity_counts
from strongroom.plans.warehouse import StoredWarehouse, count_table_rows
from strongroom.sources.scratch import new_scratch_folder


def history_backfill(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill the vault and facts from historical summaries so current reports can run on them."""
    return compute_entity_counts(backfill(spark, source_dir, target))
