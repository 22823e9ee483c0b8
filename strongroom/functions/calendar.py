"""Date arithmetic. Warehouse timestamps are timezone-naive; the session time zone is never used."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.functions.literals import sql_literal

# Ordered to match Spark's ``dayofweek``, which returns 1 for Sunday.
WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def date_id(day: str) -> Column:
    """Return the date dimension key (``yyyyMMdd`` as an integer) for a date or timestamp."""
    day = f"CAST({day} AS DATE)"
    return F.expr(f"year({day}) * 10000 + month({day}) * 100 + day({day})")


def year_month(day: str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.expr(f"left(CAST(CAST({day} AS DATE) AS STRING), 7)")


def week_of_year(day: str) -> Column:
    """Return the week number (1-54). Weeks start on Sunday and week 1 contains 1 January."""
    return F.expr(
        f"int((dayofyear({day}) + dayofweek(trunc({day}, 'YEAR')) - 2) div 7 + 1)"
    )


def start_of_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)"
    return F.expr(f"{midnight} + make_dt_interval(0, hour({timestamp}))")


def time_slot(timestamp: str, minutes: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    seconds = f"CAST({timestamp} - {sql_literal(datetime.min)} AS BIGINT)"
    return F.expr(f"{seconds} div {minutes * 60}")


def cyclic_day_of_month(month: str, ordinal: str) -> Column:
    """Return the date of day ``ordinal`` (1-based) in a month, wrapping around at month end."""
    return F.expr(
        f"date_add(trunc({month}, 'MM'), int(({ordinal} - 1) % day(last_day({month}))))"
    )


def cyclic_minute_of_hour(day: str, hour: str, ordinal: str) -> Column:
    """Return the timestamp of minute ``ordinal`` (1-based) in an hour, wrapping around after 60."""
    offset = f"make_dt_interval(0, {hour}, int(({ordinal} - 1) % 60))"
    return F.expr(f"CAST({day} AS TIMESTAMP_NTZ) + {offset}")
