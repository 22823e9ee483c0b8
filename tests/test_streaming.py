"""Streaming jobs match the batch result regardless of arrival order, batching and restarts."""

import random
import shutil
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from strongroom.plans.vault.entities import ACTIVITY
from strongroom.plans.warehouse import DerivedWarehouse
from strongroom.sources.catalog import BASE_ACTIVITY, BASE_TRANSACTION
from strongroom.sources.csv_folders import write_csv
from strongroom.sql_specs import get_sql_spec
from strongroom.streaming import jobs
from strongroom.streaming.feeds import read_landing_stream, read_parquet_stream
from strongroom.streaming.hourly import HourlyVolumes
from strongroom.streaming.ingest import RawIngest, VaultIngest
from strongroom.streaming.logins import LoginMatch, union_logins_and_transactions
from strongroom.streaming.sessions import ActivitySessions
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    write_rows,
)


class Feed:
    """File-based transaction and event streams that a test can append Parquet files to."""

    def __init__(self, spark, source_dir):
        self.folder = source_dir
        self.deliver(base_transaction=[], base_activity=[])
        self.transactions = read_parquet_stream(
            spark, str(source_dir), BASE_TRANSACTION
        )
        self.events = read_parquet_stream(spark, str(source_dir), BASE_ACTIVITY)
        self.both = union_logins_and_transactions(self.transactions, self.events)

    def deliver(self, **tables):
        for table, rows in tables.items():
            write_rows(
                self.folder / f"{table}.parquet" / f"{uuid4().hex}.parquet", table, rows
            )


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path / "feed")


def read_source_rows(source_dir, table):
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()


def logins(*timestamps):
    return [
        {"customer_number": "c", "activity_name": "LOGIN", "activity_timestamp": ts}
        for ts in timestamps
    ]


@pytest.mark.parametrize(
    "job, stream, statement",
    [
        (HourlyVolumes, "transactions", "stream_transaction_hourly"),
        (ActivitySessions, "events", "stream_activity_sessions"),
        (LoginMatch, "both", "stream_transaction_login_match"),
    ],
)
def test_stream_matches_sql_spec_despite_out_of_order_rows_duplicates_and_restart(
    spark, source, feed, target, stop_before_commit, job, stream, statement
):
    tables = {
        table: read_source_rows(source, table)
        for table in ("base_transaction", "base_activity")
    }
    for rows in tables.values():
        random.Random(4).shuffle(rows)

    for batch_idx in range(3):
        feed.deliver(
            **{table: rows[batch_idx::3] + rows[:50] for table, rows in tables.items()}
        )
        if batch_idx == 1:
            stop_before_commit(2)
            with pytest.raises(StreamingQueryException):
                job(spark, target).drain(getattr(feed, stream))
        result_df = job(spark, target).drain(getattr(feed, stream))
    assert_matches_sql(result_df, source, get_sql_spec(statement))


def test_late_event_merges_sessions_across_midnight(spark, feed, target):
    job = ActivitySessions(spark, target, period="day")
    timestamps = (
        "2024-01-05",
        "2024-01-31 23:20:00",
        "2024-02-01 00:10:00",
        "2024-03-01",
    )
    feed.deliver(base_activity=logins(*timestamps))
    assert job.drain(feed.events).count() == 4

    feed.deliver(base_activity=logins("2024-01-31 23:45:00"))
    sessions_df = job.drain(feed.events)
    assert sessions_df.count() == 3
    assert_rows_equal(
        sessions_df.filter("event_count = 3").select("session_start", "session_end"),
        [(datetime(2024, 1, 31, 23, 20), datetime(2024, 2, 1, 0, 10))],
    )
    assert job.sessions.partitions(job.sessions.batches()[-1]) == {
        "2024-01-31",
        "2024-02-01",
    }


def test_late_login_matches_transaction_across_month_boundary(spark, feed, target):
    job = LoginMatch(spark, target)
    transaction = {
        "txn_id": "t",
        "customer_number": "C",
        "trans_timestamp": "2024-02-01 00:10:00",
    }
    feed.deliver(
        base_transaction=[transaction], base_activity=logins("2024-01-31 23:39:59.999")
    )
    assert collect_sorted_rows(
        job.drain(feed.both), "login_timestamp", "is_unmatched"
    ) == [(None, 1)]

    feed.deliver(base_activity=logins("2024-01-31 23:40:00"))
    expected = [(datetime(2024, 1, 31, 23, 40), 0)]
    assert (
        collect_sorted_rows(job.drain(feed.both), "login_timestamp", "is_unmatched")
        == expected
    )


def test_vault_ingest_stores_each_version_once(
    spark, source, feed, target, stop_before_commit
):
    events = sorted(
        read_source_rows(source, "base_activity"), key=lambda row: row["load_ts"]
    )
    job = VaultIngest(spark, target, ACTIVITY)
    for start in range(0, len(events), 800):
        feed.deliver(base_activity=events[start : start + 800])
        if start == 800:
            stop_before_commit(2)
            with pytest.raises(StreamingQueryException):
                job.drain(feed.events)
        job.drain(feed.events)

    derived = DerivedWarehouse(spark, source)
    job.process(derived["raw_activity"], batch_id=99)
    version_cols = (
        "activity_hk",
        "hash_diff",
        "activity_name",
        "activity_timestamp",
        "load_ts",
    )
    distinct_versions_df = derived[ACTIVITY.satellite].select(*version_cols).distinct()
    assert_rows_equal(job.result().select(*version_cols), distinct_versions_df)
    assert_rows_equal(job.warehouse[ACTIVITY.link], derived[ACTIVITY.link])
    key_cols = ("activity_hk", "upper(event_id)", "load_ts")
    assert collect_sorted_rows(
        job.warehouse[ACTIVITY.hub], *key_cols
    ) == collect_sorted_rows(derived[ACTIVITY.hub], *key_cols)


def test_each_landing_file_is_ingested_once_across_restarts(
    spark, source, tmp_path, target
):
    write_csv(
        BASE_TRANSACTION.read(spark, source).repartition(3), str(tmp_path / "sent")
    )
    landing_zone = str(tmp_path / "landing")
    table_dir = Path(BASE_TRANSACTION.folder(landing_zone))
    table_dir.mkdir(parents=True)
    (table_dir / "notes.txt").write_text("not a table")

    def run_ingest():
        stream_df = read_landing_stream(spark, landing_zone, BASE_TRANSACTION)
        return RawIngest(spark, target, BASE_TRANSACTION).drain(stream_df)

    assert run_ingest().count() == 0
    for file in (tmp_path / "sent").glob("*.csv"):
        shutil.copy(file, table_dir)
        run_ingest()
    assert_matches_sql(run_ingest(), source, get_sql_spec("raw_transaction"))


@pytest.mark.parametrize(
    "kind, stream, rows_written",
    [(ActivitySessions, "events", 2), (LoginMatch, "both", 1)],
)
def test_late_login_rewrites_only_affected_rows_after_compaction(
    spark, feed, target, monkeypatch, kind, stream, rows_written
):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    job = kind(spark, target, period="month")
    for days in (range(1, 15), range(15, 29)):
        visits = [
            (customer, f"2024-01-{day:02} 10:00:00")
            for customer in "abc"
            for day in days
        ]
        feed.deliver(
            base_activity=[
                {**logins(ts)[0], "customer_number": customer}
                for customer, ts in visits
            ],
            base_transaction=[
                {
                    "txn_id": customer + ts,
                    "customer_number": customer,
                    "trans_timestamp": ts,
                }
                for customer, ts in visits
            ],
        )
        job.drain(getattr(feed, stream))

    feed.deliver(base_activity=logins("2024-01-09 09:50:00"))
    assert job.drain(getattr(feed, stream)).count() == 3 * 28
    table = job.tables()[-1]
    compacted_batch, latest_batch = table.batches()
    assert table.read_batches([compacted_batch]).count() == 3 * 28
    assert table.read_batches([latest_batch]).count() == rows_written
