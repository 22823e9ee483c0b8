"""Transactions matched to the login that preceded them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.parsing import parse_timestamp
from strongroom.operators.timeline import with_latest_event_time
from strongroom.sources.batch_tables import AppendTable, BatchTable, ChangeTable
from strongroom.streaming.jobs import (
    Period,
    TimePartitionedJob,
    build_customer_time_filter,
)

LOGIN = "LOGIN"
LOGIN_VALID_MINUTES = 30

_LOGIN_VALID_INTERVAL = f"INTERVAL {LOGIN_VALID_MINUTES} MINUTES"


def union_logins_and_transactions(
    transactions: DataFrame, events: DataFrame
) -> DataFrame:
    """Union the two raw streams into the input for ``LoginMatch``. Logins have a null ``txn_id``."""
    transaction_events = transactions.filter("txn_id IS NOT NULL").selectExpr(
        "upper(txn_id) AS txn_id", "customer_number", "trans_timestamp AS time"
    )
    login_events = events.filter(f"activity_name = '{LOGIN}'").selectExpr(
        "string(NULL) AS txn_id", "customer_number", "activity_timestamp AS time"
    )
    return transaction_events.unionByName(login_events)


class LoginMatch(TimePartitionedJob):
    """Flag transactions without a recent login, and clear the flag if the login arrives late."""

    name = "transaction_login_match"

    def __init__(self, spark: SparkSession, root: str, period: Period = "day"):
        super().__init__(spark, root, period)
        self.logins = AppendTable(
            spark,
            f"{self.folder}/logins",
            "customer_number string, login_timestamp timestamp_ntz, period string",
            F.col("period"),
        )
        self.matches = ChangeTable(
            spark,
            f"{self.folder}/matches",
            "txn_id string, customer_number string, trans_timestamp timestamp_ntz, "
            "login_timestamp timestamp_ntz, is_unmatched int",
            ["txn_id", "customer_number", "trans_timestamp"],
            self.period_of("trans_timestamp"),
        )

    def tables(self) -> list[BatchTable]:
        return [self.logins, self.matches]

    def prepare(self, raw: DataFrame) -> DataFrame:
        rows = raw.withColumns(
            {
                "customer_number": F.upper("customer_number"),
                "time": parse_timestamp("time"),
            }
        )
        return rows.dropna(subset=["customer_number", "time"])

    def apply(self, rows: DataFrame, batch: str) -> None:
        # Write each login to every partition in which it is valid to avoid cross-partition lookups.
        valid_periods = F.array(
            self.period_of("time"), self.period_of(f"time + {_LOGIN_VALID_INTERVAL}")
        )
        logins = rows.filter("txn_id IS NULL").distinct()
        logins = logins.withColumn("period", F.explode(F.array_distinct(valid_periods)))
        logins = logins.withColumnRenamed("time", "login_timestamp")
        self.logins.write(batch, self.logins.by_partition(logins))

        # Rematch only the stored transactions that a new login could affect.
        transaction_condition = f"trans_timestamp BETWEEN first_time AND last_time + {_LOGIN_VALID_INTERVAL}"
        transaction_filter = build_customer_time_filter(
            self.logins.read_batches([batch]), "login_timestamp", transaction_condition
        )
        partitions = self.logins.partitions(batch)
        affected_matches = self.matches.read(partitions, transaction_filter)
        new_transactions = rows.filter("txn_id IS NOT NULL").withColumnRenamed(
            "time", "trans_timestamp"
        )
        transactions = affected_matches.select(new_transactions.columns).unionByName(
            new_transactions
        )

        login_condition = f"login_timestamp BETWEEN first_time - {_LOGIN_VALID_INTERVAL} AND last_time"
        login_filter = build_customer_time_filter(
            transactions, "trans_timestamp", login_condition
        )
        matched = with_latest_event_time(
            transactions.distinct(),
            login_filter(
                self.logins.read(
                    partitions | self.matches.partitions_of(new_transactions)
                )
            ),
            "customer_number",
            "trans_timestamp",
            "login_timestamp",
            LOGIN_VALID_MINUTES,
        )
        flagged = matched.selectExpr(
            "*", "int(login_timestamp IS NULL) AS is_unmatched"
        )
        self.matches.upsert(batch, flagged)

    def result(self) -> DataFrame:
        return self.matches.read()
