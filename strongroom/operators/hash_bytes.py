"""Encode hashes as binary to reduce shuffle size, as the shuffle codec cannot compress hex digits."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Name suffixes of the columns that contain only upper-case hex hashes.
_HASH_COLUMN_SUFFIXES = ("_hk", "_sk", "hash_diff")

_DIGITS, _OTHER_TEXT = b"\x01", b"\x00"


def _convert_hash_columns(df: DataFrame, convert: Callable[[str], Column]) -> DataFrame:
    hash_cols = (
        column for column in df.columns if column.endswith(_HASH_COLUMN_SUFFIXES)
    )
    return df.withColumns({column: convert(column) for column in hash_cols})


def hashes_to_binary(df: DataFrame) -> DataFrame:
    """Convert hash keys, surrogate keys and ``hash_diff`` from hex to binary, halving their size."""
    return _convert_hash_columns(df, F.unhex)


def hashes_to_hex(df: DataFrame) -> DataFrame:
    """Convert hash columns back to hex strings; the inverse of ``hashes_to_binary``."""
    return _convert_hash_columns(df, F.hex)


def pack_text(text: Column) -> Column:
    """Losslessly encode a string as tagged binary, storing hex hashes at half their size."""
    is_hash = (F.octet_length(text) % 32 == 0) & text.rlike(r"\A[0-9A-F]+\z")
    tagged_text = F.concat(F.lit(_OTHER_TEXT), text.cast("binary"))
    return F.when(is_hash, F.concat(F.lit(_DIGITS), F.unhex(text))).otherwise(
        tagged_text
    )


def unpack_text(value: Column) -> Column:
    """Decode a value produced by ``pack_text``."""
    tag = F.substring(value, 1, 1)
    payload = F.substr(value, F.lit(2))
    return F.when(tag == F.lit(_DIGITS), F.hex(payload)).otherwise(
        payload.cast("string")
    )
