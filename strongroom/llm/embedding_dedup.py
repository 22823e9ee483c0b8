"""Near-duplicate vector detection with random-hyperplane LSH (Charikar, 2002).

The signs of a vector's random projections assign it to one bucket in each of several hash tables.
Buckets are searched in two passes. The first shuffles only a compact sketch of each vector to find
the few candidates. The second shuffles the candidate vectors and computes exact cosine similarity.

A large cluster of near-duplicates would still have quadratic cost. However, by the triangle
inequality, vectors within half the threshold angle of a centroid form a clique. Their links are
therefore counted from each member's exact similarity to the centroid, and members are compared only
with vectors outside the clique.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.batches import (
    Batches,
    Columns,
    from_matrix,
    map_partitions,
    to_matrix,
)
from strongroom.llm.corpus import bounded_sample
from strongroom.llm.tiles import iter_tiles, in_tiles, reduce_to_star_edges
from strongroom.operators.combine import broadcast_if_small
from strongroom.operators.components import connected_components
from strongroom.operators.skew import skew_join
from strongroom.sources.scratch import materialise

# Target vectors per bucket. Tables use more hyperplanes as the input grows to stay near this size.
BUCKET_ROWS = 128
# Vectors collected to estimate the centroids of large clusters. Centroids are only an optimisation.
CENTROID_SAMPLE_SIZE = 2000
_MIN_CLUSTER_SIZE = 4
_MIN_BITS = 6
_SKETCH_BITS = 256


@dataclass(frozen=True)
class Hashing:
    """LSH parameters: table count, bits per table and maximum Hamming distance between sketches."""

    tables: int
    bits: int
    sketch_distance: int
    seed: int = 0

    @classmethod
    def sized(
        cls, rows: int, threshold: float, miss_rate: float, seed: int = 0
    ) -> "Hashing":
        """Choose parameters for a false negative rate of ``miss_rate`` at exactly ``threshold``."""
        if not (0 < threshold < 1 and 0 < miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")
        flip_prob = math.acos(threshold) / math.pi
        bits = max(_MIN_BITS, (rows // BUCKET_ROWS).bit_length())
        tables = math.ceil(
            math.log(0.99 * miss_rate) / math.log1p(-((1 - flip_prob) ** bits))
        )
        pmf = [
            math.comb(_SKETCH_BITS, n)
            * flip_prob**n
            * (1 - flip_prob) ** (_SKETCH_BITS - n)
            for n in range(_SKETCH_BITS + 1)
        ]
        max_distance = next(
            n for n in range(len(pmf)) if sum(pmf[n + 1 :]) <= 0.01 * miss_rate
        )
        return cls(tables, bits, max_distance, seed)


@lru_cache(8)
def _generate_hyperplanes(hashing: Hashing, dimension: int) -> np.ndarray:
    count = _SKETCH_BITS + hashing.tables * hashing.bits
    return np.random.default_rng([hashing.seed, dimension]).standard_normal(
        (dimension, count)
    )


def _scale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Scale vectors so that squaring cannot overflow, using powers of two to avoid rounding."""
    matrix = to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: pa.ListArray) -> np.ndarray:
    matrix = _scale_vectors(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id``, ``vector`` and its 128-bit ``digest``, which is null for invalid rows."""
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    digest = "concat(hex(xxhash64(1, vector)), '-', hex(xxhash64(2, vector)))"
    return embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding AS vector"
    ).selectExpr(
        "*",
        f"if(vec_id IS NOT NULL AND exists(vector, x -> x <> 0) AND {is_finite}, {digest}, NULL)"
        " AS digest",
    )


def _estimate_centroids(vectors: DataFrame, threshold: float) -> dict[int, np.ndarray]:
    """Estimate unit-length centroids from a sample, keyed by dimension, largest cluster first."""
    sample = bounded_sample(vectors, "vec_id", CENTROID_SAMPLE_SIZE).toArrow()
    sample = sample["vector"].filter(sample["digest"].is_valid()).combine_chunks()
    centroids = {}
    for dimension in sample.value_lengths().unique():
        unit_vectors = _l2_normalise(
            sample.filter(pc.equal(sample.value_lengths(), dimension))
        )
        is_similar = unit_vectors @ unit_vectors.T >= threshold
        sums = []
        while (
            members := is_similar[is_similar.sum(axis=1).argmax()].copy()
        ).sum() >= _MIN_CLUSTER_SIZE:
            sums.append(unit_vectors[members].sum(axis=0))
            is_similar[:, members] = False
        if sums:
            centroids[dimension.as_py()] = sums / np.linalg.norm(
                sums, axis=1, keepdims=True
            )
    return centroids


def _compute_signatures(
    vectors: DataFrame, hashing: Hashing, threshold: float
) -> DataFrame:
    """Replace each valid vector with its ``sketch``, ``buckets`` and nullable ``clique`` id."""
    centroids = _estimate_centroids(vectors, threshold)
    # The epsilon prevents rounding errors from admitting a pair below the threshold.
    clique_threshold = math.cos(math.acos(threshold) / 2) + 1e-9

    def hash_vectors(unit_vectors: np.ndarray) -> Columns:
        dimension = unit_vectors.shape[1]
        clique = [None] * len(unit_vectors)
        sketch, signs = np.hsplit(
            unit_vectors @ _generate_hyperplanes(hashing, dimension) > 0, [_SKETCH_BITS]
        )
        keys = signs.reshape(-1, hashing.tables, hashing.bits) @ (
            1 << np.arange(hashing.bits)
        )
        table_ids = dimension * hashing.tables + np.arange(hashing.tables)
        if dimension in centroids:
            in_clique = unit_vectors @ centroids[dimension].T >= clique_threshold
            clique = pa.array(
                dimension * CENTROID_SAMPLE_SIZE + in_clique.argmax(1),
                mask=~in_clique.any(1),
            )
        sketch = list(map(bytes, np.packbits(sketch, axis=1)))
        return sketch, from_matrix(table_ids << hashing.bits | keys), clique

    def hash_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            is_valid = batch["digest"].is_valid()
            dimensions = pc.if_else(
                is_valid, batch["vector"].value_lengths(), 0
            ).to_numpy()
            for dimension in np.unique(dimensions).tolist():
                rows = batch.filter(dimensions == dimension)
                signatures = (
                    hash_vectors(_l2_normalise(rows["vector"]))
                    if dimension
                    else [[None] * len(rows)] * 3
                )
                yield rows["vec_id"], rows["digest"], *signatures

    schema = (
        "vec_id long, digest string, sketch binary, buckets array<long>, clique long"
    )
    return map_partitions(vectors, hash_partition, schema)


def _filter_candidates(
    signatures: DataFrame, hashing: Hashing, chunk_rows: int
) -> DataFrame:
    """Return items that share a bucket with another item within the maximum sketch distance."""

    def explode_buckets(items: DataFrame) -> DataFrame:
        return items.selectExpr(
            "item", "sketch", "clique", "explode(buckets) AS bucket"
        )

    def unpack_signs(rows: pa.RecordBatch) -> np.ndarray:
        bits = np.unpackbits(
            np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8)
        )
        return bits.reshape(-1, _SKETCH_BITS).astype(np.float32) * 2 - 1

    def compare_sketches(batches: Batches) -> Iterator[Columns]:
        for left, right in iter_tiles(batches):
            signs = unpack_signs(left)
            similarity = signs @ (signs if left is right else unpack_signs(right)).T
            is_candidate = similarity >= _SKETCH_BITS - 2 * hashing.sketch_distance
            if left is right:
                np.fill_diagonal(is_candidate, False)
            if is_candidate.any():
                items = left["item"].filter(is_candidate.any(1)), right["item"].filter(
                    is_candidate.any(0)
                )
                yield [pa.concat_arrays(items).unique()]

    tiles = in_tiles(signatures, explode_buckets, chunk_rows)
    return map_partitions(tiles, compare_sketches, "item long")


def _verify_candidates(
    candidates: DataFrame, threshold: float, chunk_rows: int
) -> DataFrame:
    """Verify candidates by exact cosine similarity, returning (``item``, ``root``) edges.

    ``n_links`` is a partial count that must be summed per item. Each pair is counted only in the
    first hash table where it collides, and each neighbour counts along with its exact duplicates.
    """

    def explode_buckets(items: DataFrame) -> DataFrame:
        return items.selectExpr("*", "posexplode(buckets) AS (table_no, bucket)")

    def compare_vectors(batches: Batches) -> Iterator[Columns]:
        for left, right in iter_tiles(batches):
            a = _scale_vectors(left["vector"])
            b = _scale_vectors(right["vector"])
            norms = np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
            cliques = left["clique"].fill_null(-1), right["clique"].fill_null(-2)
            is_linked = (a @ b.T / norms >= threshold) & np.not_equal.outer(*cliques)
            i, j = np.nonzero(np.triu(is_linked, 1) if left is right else is_linked)
            keys = to_matrix(left["buckets"]), to_matrix(right["buckets"])
            for earlier_table in range(left["table_no"][0].as_py()):
                is_new = keys[0][i, earlier_table] != keys[1][j, earlier_table]
                i, j = i[is_new], j[is_new]
            if len(i):
                endpoints = left["item"].to_numpy()[i], right["item"].to_numpy()[j]
                weights = right["copies"].to_numpy()[j], left["copies"].to_numpy()[i]
                items, roots = reduce_to_star_edges(*endpoints)
                item_idx = np.searchsorted(items, np.concatenate(endpoints))
                yield items, roots, np.bincount(
                    item_idx, np.concatenate(weights)
                ).astype(np.int64)

    tiles = in_tiles(candidates, explode_buckets, chunk_rows)
    links = map_partitions(tiles, compare_vectors, "item long, root long, n_links long")
    members = candidates.filter("clique IS NOT NULL")
    # Safe to broadcast: there are fewer cliques than sampled vectors.
    cliques = members.groupBy("clique").agg(
        F.min("item").alias("root"), F.sum("copies").alias("n")
    )
    members = members.join(F.broadcast(cliques), "clique")
    links = links.union(members.selectExpr("item", "root", "n - copies"))
    return links.groupBy("item", "root").agg(F.expr("sum(n_links) AS n_links"))


def group_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    seed: int = 0,
    chunk_rows: int = 512,
) -> DataFrame:
    """Group the rows of ``embeddings`` (``vec_id``, ``embedding``) by cosine similarity.

    Returns one row per input row: ``vec_id``; ``n_links``, the number of other rows found with a
    double-precision cosine similarity of at least ``threshold``; ``component_id``, the smallest id
    in the connected component; and ``kept``, true for that id. There are no false positives. At any
    input size, the false negative rate is ``miss_rate`` for pairs at the threshold, much lower for
    more similar pairs, and zero for exact duplicates.

    A vector never matches if it is null, empty or all zeros, contains a null or non-finite value,
    or has a null id. Vectors of different dimensions never match each other. Each id must identify
    a single vector; repeated rows count as exact duplicates. Exact duplicates are compared only
    once, regardless of how many there are.
    """
    vectors = _prepare_vectors(embeddings)
    hashing = Hashing.sized(embeddings.count(), threshold, miss_rate, seed)
    signatures = materialise(_compute_signatures(vectors, hashing, threshold), "signs")
    representative = F.expr(
        "min(struct(vec_id AS item, sketch, buckets, clique)) AS first"
    )
    copy_count = F.expr("count(*) AS copies")
    deduped = (
        signatures.dropna(subset="digest")
        .groupBy("digest")
        .agg(representative, copy_count)
    )
    deduped = materialise(deduped.select("digest", "first.*", "copies"), "vectors")

    candidate_ids = _filter_candidates(deduped, hashing, chunk_rows)
    candidate_ids = candidate_ids.union(
        deduped.filter("clique IS NOT NULL").select("item")
    ).distinct()
    candidates = deduped.join(candidate_ids, "item").select(
        "item", "copies", "buckets", "clique"
    )
    candidates = broadcast_if_small(
        materialise(candidates, "suspects"), 8_000_000 // hashing.tables
    )
    candidates = vectors.selectExpr("vec_id AS item", "vector").join(candidates, "item")
    candidates = materialise(candidates.dropDuplicates(["item"]), "suspects")
    links = materialise(_verify_candidates(candidates, threshold, chunk_rows), "links")

    roots = connected_components(links.select("item", "root")).toDF("item", "root")
    degrees = links.groupBy("item").agg(F.expr("sum(n_links) AS n_links"))
    groups = deduped.join(degrees, "item", "left").join(roots, "item", "left")
    groups = groups.selectExpr(
        "digest",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "coalesce(root, item) AS root",
    )
    members = signatures.selectExpr(
        "vec_id", "coalesce(digest, string(vec_id)) AS digest"
    )
    return skew_join(
        members, groups.filter("n_links > 0"), "digest", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0L) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root = vec_id, true) AS kept",
    )
