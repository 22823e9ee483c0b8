"""Ready-to-run corpus jobs. Each applies one operator to a full table in a source folder."""

from datetime import datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.corpus import read_table, sanitize_text
from strongroom.llm.decontamination import flag_contaminated
from strongroom.llm.embedding_dedup import group_near_duplicate_vectors
from strongroom.llm.html.extraction import extract_main_text, fit_extractor
from strongroom.llm.packing import packing_manifest
from strongroom.llm.quality import classify_quality
from strongroom.llm.secret_scan import PATTERN_KINDS, find_secrets
from strongroom.llm.sharding import assign_shards, shard_for_key
from strongroom.llm.simhash import group_near_duplicates
from strongroom.llm.token_counts import (
    longest_prefix_within,
    prefix_token_counts,
    total_tokens,
)
from strongroom.llm.warc.archive import fetch_urls, write_archive
from strongroom.plans.base import reporting_date
from strongroom.sources.scratch import materialise, new_scratch_folder

CONTEXT_TOKENS = 1024
SHARDS = 40
# Bytes each record occupies in a shard in addition to its text.
RECORD_OVERHEAD = 16

# DuckDB SQL that produces the same result as ``archived_pages``.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), stored AS (
    SELECT *,
           CASE WHEN strlen(payload) >= 1000
                THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id)
           END AS refers_to
    FROM payloads
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       refers_to
FROM stored
"""


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    documents, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(documents, benchmark)


def embedding_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's links and near-duplicate group at a cosine similarity of 0.95."""
    return group_near_duplicate_vectors(
        read_table(spark, source, "embeddings"), threshold=0.95
    )


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Archive all pages, fetch each URL through the index, and return the records' metadata."""
    pages = read_table(spark, source, "pages")
    path = target or new_scratch_folder(spark, "archive")
    write_archive(pages, path, datetime.combine(reporting_date(spark), time()))
    return fetch_urls(pages, path).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return each document piece with its position in a training sequence."""
    return packing_manifest(read_table(spark, source, "documents"), CONTEXT_TOKENS)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, source, "pages")
    texts = extract_main_text(pages, fit_extractor(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels outside the holdout split."""
    documents, labels = (
        read_table(spark, source, name) for name in ("documents", "labels")
    )
    return classify_quality(documents, labels)


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, source, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's size and how many of its code points fit in the context window."""
    return prefix_token_counts(read_table(spark, source, "documents")).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        total_tokens().alias("n_tokens"),
        (total_tokens() > CONTEXT_TOKENS).alias("over_limit"),
        longest_prefix_within(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to equally weighted shards, and report their shard if one more is added.

    Documents with the same id (including null) use their text as a tiebreaker, so row numbering is
    spread across tasks and their slots do not depend on input order.
    """
    text = sanitize_text().cast("binary")
    records = read_table(spark, source, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    records = materialise(records, "records")
    assignments = assign_shards(
        records, "doc_id", [1] * SHARDS, identity=["size", "text_crc32"]
    )
    return assignments.withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), [1] * (SHARDS + 1))
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex findings."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return find_secrets(read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
