"""Hash functions for business keys, record versions and surrogate ids."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical input format for all stored hashes. Changing any of these changes every key.
NULL_SENTINEL = "^^"
SEPARATOR = "||"
VALUE_WIDTH = 255

ID_DIGITS = 30


def _to_canonical_string(value: str) -> str:
    """Build the SQL that converts a value to its canonical string for hashing.

    Dates render as 2024-03-09, amounts as -0.50, timestamps with seven fractional digits, and null
    as ``^^``. ``typeof`` is constant-folded, so the optimiser keeps only the matching branch.
    """
    text = f"CAST({value} AS STRING)"
    padded_ts = f"concat({text}, substr('.0000000', length({text}) - 18))"
    formatted = f"IF(typeof({value}) = 'timestamp_ntz', {padded_ts}, left({text}, {VALUE_WIDTH}))"
    return f"coalesce({formatted}, '{NULL_SENTINEL}')"


def _concat_values(values: tuple[str, ...]) -> str:
    return f"concat_ws('{SEPARATOR}', {', '.join(map(_to_canonical_string, values))})"


def key_text(value: str) -> Column:
    """Return the normalised key before hashing: an equivalent but much cheaper grouping key."""
    return F.expr(f"upper({_to_canonical_string(value)})")


def hash_key(*values: str) -> Column:
    """Return the case-insensitive hash of a business key as 32 hex digits. Never null."""
    return F.expr(f"upper(md5(upper({_concat_values(values)})))")


def hash_key_or_null(value: str) -> Column:
    """Hash a nullable code, preserving null so a fact without it references no dimension row."""
    return F.when(F.expr(f"{value} IS NOT NULL"), hash_key(value))


def hash_diff(*values: str) -> Column:
    """Return a case-sensitive hash of attributes as 32 hex digits, for change detection."""
    return F.expr(f"upper(md5({_concat_values(values)}))")


def surrogate_id(prefix: str, *parts: str) -> Column:
    """Build a deterministic id such as ``EV_9F2C...``, treating null parts as empty strings."""
    parts_sql = ", ".join(f"coalesce(CAST({part} AS STRING), '')" for part in parts)
    digest = f"upper(md5(concat_ws('_', {parts_sql})))"
    return F.expr(f"concat({prefix}, '_', left({digest}, {ID_DIGITS}))")


def hmac_sha256(value: str, key: bytes) -> Column:
    """Compute a string's HMAC-SHA-256 (RFC 2104) as 64 upper-case hex digits, preserving null."""
    block_size = hashlib.sha256().block_size
    padded_key = (
        key if len(key) <= block_size else hashlib.sha256(key).digest()
    ).ljust(block_size, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_digest = F.unhex(
        F.sha2(F.concat(inner_key, F.expr(f"CAST({value} AS BINARY)")), 256)
    )
    return F.upper(F.sha2(F.concat(outer_key, inner_digest), 256))


def leading_bits(hex_digest: Column) -> Column:
    """Convert the first eight hex digits of a hash to an unsigned integer."""
    return F.conv(F.substring(hex_digest, 1, 8), 16, 10).cast("bigint")


def row_digest(*values: str) -> Column:
    """Return a numeric row hash for use in a ``checksum``."""
    return leading_bits(hash_diff(*values))


def checksum(digest: str) -> Column:
    """Sum row digests into an order-independent checksum; return 0 if there are none."""
    return F.expr(f"coalesce(sum(CAST({digest} AS DECIMAL(38,0))), 0)")
