"""Jobs that expand the legacy summaries and generate test data."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strongroom.concurrency import map_concurrently
from strongroom.operators.combine import union_tables
from strongroom.plans.prepare.detection import compute_detection_rates
from strongroom.plans.raw.ingest import profile_landed_tables
from strongroom.plans.raw.views import RAW_VIEWS
from strongroom.plans.warehouse import DerivedWarehouse
from strongroom.sources.catalog import EXTRACTS
from strongroom.sources.csv_folders import write_csv
from strongroom.sources.inputs import find_available_tables
from strongroom.sources.scratch import materialise, new_scratch_folder

log = logging.getLogger(__name__)

SAMPLE_RATE = 0.02


def _folder(spark: SparkSession, target: str | None, stage: str) -> str:
    return f"{target or new_scratch_folder(spark, 'prepared')}/{stage}"


def fault_detection_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which injected faults the cleaning rules detect and which they miss."""
    return compute_detection_rates(DerivedWarehouse(spark, source_dir))
