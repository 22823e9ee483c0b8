"""Compression and encoding options for Parquet writes."""

# Most stored data is hex-encoded hashes. Snappy does not compress them, while Zstandard halves
# their size and does best at its fastest level. Version 2 pages also delta-encode string prefixes.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "PARQUET_2_0",
}
