"""Streaming file sources for raw extracts."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.plans.raw.views import clean_text, build_typed_view
from strongroom.sources.catalog import Extract
from strongroom.sources.csv_folders import READ_OPTIONS

# Limit input per trigger so that a backlog does not become one oversized micro-batch.
BYTES_PER_BATCH = 64 * 2**30

_FILE_SOURCE_OPTIONS = {
    "maxBytesPerTrigger": BYTES_PER_BATCH,
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    "maxFileAge": "36500d",
}


def read_landing_stream(
    spark: SparkSession, landing_zone: str, extract: Extract
) -> DataFrame:
    """The typed rows of each ``.csv`` file that appears in an extract's landing folder."""
    reader = spark.readStream.schema(extract.schema).options(
        **READ_OPTIONS, **_FILE_SOURCE_OPTIONS
    )
    return build_typed_view(
        clean_text(reader.csv(extract.folder(landing_zone)), extract), extract
    )


def read_parquet_stream(
    spark: SparkSession, source_dir: str, extract: Extract
) -> DataFrame:
    """Stream typed rows from ``<source_dir>/<extract>.parquet``, including files added later."""
    reader = spark.readStream.schema(extract.schema).options(**_FILE_SOURCE_OPTIONS)
    # Use a glob so the path can be a single file; otherwise the file source requires a folder.
    source_df = reader.parquet(f"{source_dir}/{{{extract.name}}}.parquet")
    return build_typed_view(clean_text(source_df, extract), extract)
