"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku et al., 2007)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strongroom.llm.batches import Columns, map_batches
from strongroom.llm.corpus import select_texts, without_documents
from strongroom.llm.pigeonhole import BITS, to_bit_matrix, link_similar_fingerprints
from strongroom.operators.components import connected_components
from strongroom.operators.skew import skew_join
from strongroom.sources.scratch import materialise

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles.
    Lowercasing and whitespace splitting are ASCII-only. A text shorter than ``shingle_words``
    forms a single shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ):
        bit_counts += to_bit_matrix(hash_batch).sum(axis=0, dtype=np.uint16)
        num_shingles += len(hash_batch)
    return (
        np.packbits(2 * bit_counts > num_shingles, bitorder="little")
        .view(np.int64)
        .item()
    )


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the ``fingerprint`` (a long) of each document's full text."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        return batch["doc_id"], [fingerprint(text, shingle_words) for text in texts]

    return map_batches(
        select_texts(documents), fingerprint_batch, "doc_id long, fingerprint long"
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and the near-duplicate ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    ``component_id`` is the smallest id in the connected component. Null, empty and blank texts have
    fingerprint zero and are linked like any other. A null id joins its component but is ignored
    when choosing the label. Fingerprints are deduplicated before the similarity search.
    """
    fingerprints_df = materialise(
        compute_fingerprints(documents, shingle_words), "fingerprints"
    )
    distinct_df = (
        fingerprints_df.groupBy("fingerprint")
        .agg(F.min("doc_id"))
        .toDF("item", "first_id")
    )
    distinct_df = materialise(distinct_df, "fingerprints")
    roots_df = connected_components(
        link_similar_fingerprints(distinct_df.select("item"), max_distance)
    )

    components_df = distinct_df.join(roots_df.toDF("item", "root"), "item", "left")
    components_df = components_df.selectExpr(
        "item AS fingerprint", "coalesce(root, item) AS root", "first_id"
    )
    labels_df = components_df.groupBy("root").agg(
        F.expr("min(first_id) AS component_id")
    )
    labelled_df = skew_join(components_df, labels_df, "root").select(
        "fingerprint", "component_id"
    )
    return skew_join(fingerprints_df, labelled_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id, including null, count as one document, and at most one of them is kept.
    """
    groups_df = group_near_duplicates(documents, shingle_words, max_distance)
    id_stats_df = groups_df.groupBy("doc_id").agg(
        F.expr("bool_or(doc_id <=> component_id) AS is_kept"),
        F.expr("count(*) AS n_rows"),
    )
    duplicates_df = materialise(
        id_stats_df.filter("NOT is_kept OR n_rows > 1"), "duplicates"
    )
    unique_df = without_documents(documents, duplicates_df)
    repeated_ids_df = duplicates_df.filter("is_kept").select("doc_id")
    if repeated_ids_df.isEmpty():
        return unique_df
    repeated_rows_df = documents.join(
        repeated_ids_df,
        documents["doc_id"].eqNullSafe(repeated_ids_df["doc_id"]),
        "left_semi",
    )
    canonical_row = F.min_by(F.struct("*"), F.to_json(F.struct("*"))).alias("row")
    return unique_df.union(
        repeated_rows_df.groupBy("doc_id").agg(canonical_row).select("row.*")
    )
