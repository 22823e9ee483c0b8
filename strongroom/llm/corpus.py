"""Corpus table readers and transformations shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.operators.bloom import FILTER_KEYS, BloomFilter
from strongroom.operators.combine import BROADCAST_KEYS
from strongroom.sources.scratch import materialise


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<table>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a sanitized, non-null ``text`` column."""
    return documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def without_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` whose ``doc_id`` is not in ``excluded``.

    Uses a null-safe anti join. A small id set is broadcast. For a larger one, a Bloom filter is
    broadcast and only candidate matches are shuffled. If the ids would saturate the filter, all
    documents are shuffled.
    """
    ids = excluded.select(
        F.col("doc_id").cast(documents.select("doc_id").schema[0].dataType)
    )
    ids = materialise(ids, "unwanted")

    def anti_join(rows: DataFrame, lookup: DataFrame) -> DataFrame:
        return rows.join(
            lookup, rows["doc_id"].eqNullSafe(lookup["doc_id"]), "left_anti"
        )

    if (id_count := ids.count()) <= BROADCAST_KEYS:
        return anti_join(documents, F.broadcast(ids))
    if id_count > FILTER_KEYS:
        return anti_join(documents, ids)
    bloom = BloomFilter(ids, id_count)
    return bloom.strangers(documents).union(anti_join(bloom.candidates(documents), ids))


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Sample at most ``size`` rows for model fitting, selected and ordered by a hash of ``key``.

    Rows are pre-filtered map-side, so all tasks together emit only about ``size`` rows.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64(key, F.lit("sample")), 11) / 2.0**53
    fraction = (1.1 * size + 100) / max(rows.count(), 1)
    return (
        rows.filter(uniform_hash < fraction)
        .orderBy(uniform_hash, *rows.columns)
        .limit(size)
    )
