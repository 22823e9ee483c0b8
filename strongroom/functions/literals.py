"""Conversion of Python values to Spark SQL literals, and of conditions to 0/1 flags."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_literal(value: str | int | date | datetime) -> str:
    """Format a value as a Spark SQL literal. Unlike ``lit``, keep datetimes timezone-naive."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_list(values: Iterable[str | int]) -> str:
    """Format values as a parenthesised list for an ``IN`` clause."""
    return "(" + ", ".join(map(sql_literal, values)) + ")"


def flag(condition: str) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.expr(f"IF({condition}, 1, 0)")
