"""Sessionization of app events per customer. Late events can extend or merge sessions."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.operators.timeline import merge_sessions
from strongroom.plans.base import reporting_date
from strongroom.plans.mart.activity import INTERNAL_TRANSFER
from strongroom.plans.vault.entities import ACTIVITY
from strongroom.sources.batch_tables import AppendTable, BatchTable, ChangeTable
from strongroom.streaming.jobs import (
    Period,
    TimePartitionedJob,
    build_customer_time_filter,
    append_unseen_rows,
)

GAP_MINUTES = 30

_GAP_INTERVAL = f"INTERVAL {GAP_MINUTES} MINUTES"


class ActivitySessions(TimePartitionedJob):
    """Incrementally merge new events into adjacent sessions without reprocessing old events.

    Sessions are partitioned by their timeout timestamp. Events after the timeout cannot change a
    session, so a batch never reads partitions before that of its earliest event.
    """

    name = "activity_sessions"

    def __init__(self, spark: SparkSession, root: str, period: Period = "day"):
        super().__init__(spark, root, period)
        self.events = AppendTable(
            spark,
            f"{self.folder}/events",
            "customer_number string, time timestamp_ntz, marked_id string, marked_name string",
            self.period_of("time"),
        )
        self.sessions = ChangeTable(
            spark,
            f"{self.folder}/sessions",
            "customer_number string, session_start timestamp_ntz, session_end timestamp_ntz, "
            "event_count bigint, transfer_internal_count bigint",
            ["customer_number", "session_start", "session_end"],
            self.period_of(f"session_end + {_GAP_INTERVAL}"),
        )

    def tables(self) -> list[BatchTable]:
        return [self.events, self.sessions]

    def prepare(self, raw: DataFrame) -> DataFrame:
        # The '=' prefix distinguishes empty strings from nulls, so deduplication can use plain equality.
        events = ACTIVITY.clean(raw, reporting_date(self.spark)).selectExpr(
            "upper(customer_number) AS customer_number",
            "activity_timestamp AS time",
            "coalesce('=' || upper(event_id), '') AS marked_id",
            "coalesce('=' || activity_name, '') AS marked_name",
        )
        return events.dropna(subset=["customer_number", "time"])

    def apply(self, rows: DataFrame, batch: str) -> None:
        event_sessions = append_unseen_rows(
            self.events, batch, rows, rows.columns
        ).selectExpr(
            "customer_number",
            "time AS session_start",
            "time AS session_end",
            "1L AS event_count",
            f"bigint(marked_name = '={INTERNAL_TRANSFER}') AS transfer_internal_count",
        )
        gap_condition = f"first_time < session_end + {_GAP_INTERVAL} AND session_start < last_time + {_GAP_INTERVAL}"
        min_partition = min(self.events.partitions(batch), default=None)
        partitions = {
            name
            for name in self.sessions.partitions()
            if min_partition and name >= min_partition
        }
        affected_sessions = self.sessions.read(
            partitions,
            build_customer_time_filter(event_sessions, "session_start", gap_condition),
        )
        sessions_to_merge = affected_sessions.unionByName(event_sessions)
        count_columns = ["event_count", "transfer_internal_count"]
        merged = merge_sessions(
            sessions_to_merge, "customer_number", GAP_MINUTES, count_columns
        )
        self.sessions.upsert(batch, merged, instead_of=affected_sessions)

    def result(self) -> DataFrame:
        return self.sessions.read()
