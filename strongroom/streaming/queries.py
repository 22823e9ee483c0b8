"""Run streaming jobs until caught up. Reruns on the same target resume from its checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.sources.catalog import BASE_ACTIVITY, BASE_TRANSACTION
from strongroom.sources.scratch import new_scratch_folder
from strongroom.streaming.feeds import read_parquet_stream
from strongroom.streaming.hourly import HourlyVolumes
from strongroom.streaming.logins import LoginMatch, union_logins_and_transactions
from strongroom.streaming.sessions import ActivitySessions


def stream_transaction_hourly(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate hourly transaction volumes per currency from a stream with late and duplicate rows."""
    job = HourlyVolumes(spark, target or new_scratch_folder(spark, "warehouse"))
    return job.drain(read_parquet_stream(spark, source_dir, BASE_TRANSACTION))


def stream_activity_sessions(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize each customer's streamed app events with a 30-minute inactivity gap."""
    job = ActivitySessions(spark, target or new_scratch_folder(spark, "warehouse"))
    return job.drain(read_parquet_stream(spark, source_dir, BASE_ACTIVITY))


def stream_transaction_login_match(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Match streamed transactions to the customer's latest login in the preceding 30 minutes."""
    stream = union_logins_and_transactions(
        read_parquet_stream(spark, source_dir, BASE_TRANSACTION),
        read_parquet_stream(spark, source_dir, BASE_ACTIVITY),
    )
    return LoginMatch(spark, target or new_scratch_folder(spark, "warehouse")).drain(
        stream
    )
