"""Skew-tolerant pairwise comparison of items within hash buckets.

An oversized bucket is split into chunks, and each pair of chunks forms a *tile*. Tiles are small,
are distributed across all tasks and emit one row per item, so item pairs are never shuffled.
Chunks of a known clique are compared with the remaining chunks, but not with each other.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.batches import Batches
from strongroom.operators.combine import broadcast_if_small
from strongroom.sources.scratch import materialise

# Expected number of sampled items per full chunk when estimating bucket sizes.
_SAMPLES_PER_CHUNK = 32


def in_tiles(
    items_df: DataFrame,
    assign_buckets: Callable[[DataFrame], DataFrame],
    rows_per_chunk: int,
) -> DataFrame:
    """Repartition items into tiles, to be read with ``align_batches_to_tiles`` or ``iter_tiles``.

    ``assign_buckets`` returns one row for each ``item`` and ``bucket`` it belongs to. The result
    adds ``tile`` and ``side``, and is sorted within partitions by bucket, tile and side. Any two
    rows of a bucket are paired exactly once: both on side 0 of a tile, or one on side -1 and the
    other on side 1. Only pairs with the same value in the optional ``clique`` column may be
    skipped. The bucket size estimate affects only the number of tiles, not correctness.
    """
    bucketed_df = assign_buckets(items_df)
    clique_expr = "clique" if "clique" in bucketed_df.columns else "int(NULL)"
    stride = max(rows_per_chunk // _SAMPLES_PER_CHUNK, 1)
    sample_df = items_df.filter(
        F.pmod(F.xxhash64("item", F.lit("size")), F.lit(stride)) == 0
    )
    skewed_buckets_df = (
        assign_buckets(sample_df)
        .groupBy("bucket", F.expr(f"{clique_expr} AS crowd"))
        .agg(F.expr(f"count(*) * {stride} / {rows_per_chunk} AS size"))
        .groupBy("bucket")
        .agg(
            F.expr("sum(size) AS size"),
            F.expr("max_by(crowd, nvl2(crowd, size, 0)) AS crowd"),
            F.expr("max(nvl2(crowd, size, 0)) AS crowd_size"),
        )
        .filter("size > 1")
        .selectExpr("*", "greatest(ceil(size - crowd_size), 1) AS mixed")
        .selectExpr("bucket", "crowd", "mixed", "mixed + ceil(crowd_size) AS chunks")
    )
    # The largest clique (`crowd`) goes in a bucket's last chunks, other rows in the first `mixed`.
    chunk_index_expr = f"if({clique_expr} = crowd, mixed + pmod(draw, chunks - mixed), pmod(draw, mixed))"
    return (
        bucketed_df.join(
            broadcast_if_small(materialise(skewed_buckets_df, "crowded")),
            "bucket",
            "left",
        )
        .fillna({"mixed": 1, "chunks": 1})
        .withColumn("draw", F.xxhash64("item"))
        .withColumn("own", F.expr(chunk_index_expr))
        .withColumn(
            "other", F.expr("explode(sequence(0, if(own < mixed, chunks, mixed) - 1))")
        )
        .selectExpr(
            *bucketed_df.columns,
            "least(own, other) * chunks + greatest(own, other) AS tile",
            "tinyint(sign(own - other)) AS side",
        )
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "side")
    )


def align_batches_to_tiles(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete tiles, each with the row offsets of its tile boundaries."""
    pending = None
    for batch in filter(len, batches):
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        bucket_ids = batch["bucket"].to_numpy()
        tile_ids = batch["tile"].to_numpy()
        is_boundary = (bucket_ids[1:] != bucket_ids[:-1]) | (
            tile_ids[1:] != tile_ids[:-1]
        )
        bounds = np.concatenate([[0], np.flatnonzero(is_boundary) + 1])
        pending = batch[bounds[-1] :]
        if len(bounds) > 1:
            yield batch[: bounds[-1]], bounds
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def iter_tiles(batches: Batches) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield the two sides of each tile. A self-comparison tile yields the same object twice."""
    for batch, bounds in align_batches_to_tiles(batches):
        sides = batch["side"].to_numpy()
        for start, end in pairwise(bounds):
            right_start = start + np.searchsorted(sides[start:end], 0)
            if sides[start] == 0 and end - start > 1:
                tile = batch[start:end]
                yield tile, tile
            elif start < right_start < end:
                yield batch[start:right_start], batch[right_start:end]


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge per node, pointing to the smallest node in its component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parents]
