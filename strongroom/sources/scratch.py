"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from strongroom.sources.parquet import PARQUET_OPTIONS

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def _get_local_temp_root() -> str:
    root = tempfile.mkdtemp(prefix="strongroom-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _get_local_temp_root()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder below ``spark.checkpoint.dir``.

    Only a single-machine session without that setting gets a temporary folder instead, which
    lasts until the process ends.
    """
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def materialise(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch space and reread it to truncate lineage and avoid recomputation."""
    spark = df.sparkSession
    path = new_scratch_folder(spark, prefix)
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
