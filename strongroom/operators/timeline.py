"""Sessionisation and as-of joins. Both bucket time into slots to spread a hot key across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.calendar import time_slot


def merge_sessions(
    spans: DataFrame, key: str, gap_minutes: int, counters: Sequence[str]
) -> DataFrame:
    """Merge each key's spans that are less than ``gap_minutes`` apart, summing their ``counters``.

    A span has ``session_start`` and ``session_end``; it may be one event or an existing session.
    Spans that start in the same gap-sized slot always merge, so they are pre-aggregated before the
    shuffle, and the window processes one row per slot regardless of how many events a key has.
    """
    aggregates = [
        F.expr("min(session_start) AS session_start"),
        F.expr("max(session_end) AS session_end"),
        *(F.expr(f"sum({counter}) AS {counter}") for counter in counters),
    ]
    slots = spans.groupBy(key, time_slot("session_start", gap_minutes)).agg(*aggregates)

    window = Window.partitionBy(key).orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = F.expr(
        f"count_if(session_start - _reach >= INTERVAL {gap_minutes} MINUTES)"
    )
    sessionised = slots.withColumn("_reach", max_prior_end).withColumn(
        "_session", gap_count.over(window)
    )
    return sessionised.groupBy(key, "_session").agg(*aggregates).drop("_session")


def with_latest_event_time(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_time: str,
    event_time: str,
    lookback_minutes: int,
) -> DataFrame:
    """Add the latest ``event_time`` for each row's key within ``lookback_minutes`` before ``row_time``.

    Both bounds are inclusive, and rows with no matching event get null. To avoid a range join, rows
    and events are unioned and sorted per key and slot, with the last event of each slot carried
    forward into the next.
    """
    slotted_events = events.select(key, event_time).withColumn(
        "_slot", time_slot(event_time, lookback_minutes)
    )
    carried_forward = slotted_events.groupBy(key, F.expr("_slot + 1 AS _slot")).agg(
        F.max(event_time).alias(event_time)
    )
    slotted_rows = df.withColumns(
        {"_slot": time_slot(row_time, lookback_minutes), "_is_row": F.lit(True)}
    )
    timeline = slotted_rows.unionByName(
        slotted_events.unionByName(carried_forward), allowMissingColumns=True
    )

    running_window = (
        Window.partitionBy(key, "_slot")
        .orderBy(F.coalesce(row_time, event_time), F.asc_nulls_first("_is_row"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = timeline.withColumn(
        event_time, F.max(event_time).over(running_window)
    ).filter("_is_row")
    recent_time = f"IF({row_time} - {event_time} <= INTERVAL {lookback_minutes} MINUTES, {event_time}, NULL)"
    return matched.selectExpr(*df.columns, f"{recent_time} AS {event_time}")
