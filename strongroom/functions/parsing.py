"""Strict parsers for dates, timestamps and amounts. Malformed input yields null, never an error.

Spark's casts are too permissive (``2024-3``, time zones, ``1E7``), so each parser validates the
format first and relies on the cast only for calendar and range checks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.functions.literals import sql_literal

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,7})?"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?"
_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"

# Supported birth date formats, in order of precedence. Each maps to a SQL predicate that detects
# the format and the start positions of the year, month and day.
BIRTH_DATE_FORMATS = {
    "DATETIME": ("{text} LIKE '____-__-__ %'", (1, 6, 9)),
    "COMPACT": ("length({text}) = 8 AND {text} NOT RLIKE '[-/]'", (1, 5, 7)),
    "SLASH": ("{text} LIKE '__/__/____'", (7, 1, 4)),
    "DAY_FIRST": (
        "{text} LIKE '__-__-____' AND {text} RLIKE '^(1[3-9]|[2-9][0-9])'",
        (7, 4, 1),
    ),
    "MONTH_FIRST": ("{text} LIKE '__-__-____'", (7, 1, 4)),
}


def _cast_if_matches(text: str, pattern: str, data_type: str) -> Column:
    regex = sql_literal(rf"\A{pattern}\z")
    return F.expr(
        f"CASE WHEN {text} RLIKE {regex} THEN try_cast({text} AS {data_type}) END"
    )


def parse_date(text: str) -> Column:
    """Parse a ``yyyy-MM-dd`` date, optionally followed by a valid time of day."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "DATE")


def parse_timestamp(text: str) -> Column:
    """Parse a date with an optional time and no time zone, truncating to microseconds."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "TIMESTAMP_NTZ")


def parse_amount(text: str) -> Column:
    """Parse a plain decimal as ``decimal(18,2)``, rounding half away from zero."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, "DECIMAL(18,2)")


def detect_birth_date_format(text: str) -> Column:
    """Return the name of the first matching format in ``BIRTH_DATE_FORMATS``, or ``NONE``."""
    branches = " ".join(
        f"WHEN {predicate.format(text=text)} THEN '{format_name}'"
        for format_name, (predicate, _) in BIRTH_DATE_FORMATS.items()
    )
    return F.expr(f"CASE {branches} ELSE 'NONE' END")


def parse_birth_date(text: str) -> Column:
    """Parse a birth date using the first matching format, with no fallback to later formats."""
    branches = " ".join(
        f"WHEN {predicate.format(text=text)} THEN concat_ws('-', "
        f"substr({text}, {year}, 4), substr({text}, {month}, 2), substr({text}, {day}, 2))"
        for predicate, (year, month, day) in BIRTH_DATE_FORMATS.values()
    )
    return _cast_if_matches(f"CASE {branches} END", _DATE_PATTERN, "DATE")
