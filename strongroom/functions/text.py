"""String cleaning for source data."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.functions.literals import sql_list, sql_literal

# Placeholders that source systems and spreadsheets use for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Characters with the Unicode White_Space property.
WHITESPACE = "".join(
    chr(code_point)
    for code_point in (
        0x09,
        0x0A,
        0x0B,
        0x0C,
        0x0D,
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)


def normalise(text: str, null_markers: Iterable[str] = NULL_MARKERS) -> Column:
    """Replace null markers with null, then trim leading and trailing whitespace.

    Order matters: a padded ``NULL`` stays a string, and whitespace-only input becomes empty.
    Trimming is slow, so it is skipped for strings that start and end with visible ASCII characters.
    """
    last_byte = f"substr(binary({text}), -1)"
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND {last_byte} >= X'21' AND {last_byte} < X'7E'"
    return F.expr(
        f"CASE WHEN {text} IN {sql_list(null_markers)} THEN NULL WHEN {is_trimmed} THEN {text} "
        f"ELSE btrim({text}, {sql_literal(WHITESPACE)}) END"
    )


def fit(text: str, width: int | None = None) -> Column:
    """Truncate a string to a column's ``width`` in code points; ``None`` means no limit."""
    if width is None:
        return F.expr(text)
    return F.expr(f"IF(octet_length({text}) > {width}, left({text}, {width}), {text})")
