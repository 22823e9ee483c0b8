"""Exact Hamming distance search over 64-bit fingerprints using the general pigeonhole principle.

Based on Qin et al., "GPH: Similarity Search in Hamming Space" (2018). The bits are split into m
partitions, each with a threshold of at least -1, such that the thresholds sum to d - m + 1. Two
fingerprints within distance d are then within the threshold in at least one partition. Any such
allocation finds all matches, so each query uses the one that minimises its estimated candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strongroom.llm.batches import (
    Batches,
    Columns,
    sum_batch_counts,
    map_partitions,
    split_ranges_by_size,
)
from strongroom.llm.tiles import in_tiles, reduce_to_star_edges, align_batches_to_tiles

BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 30
# Candidate counts are estimated from exact histograms over segments of at most this many bits.
_SEGMENT_BITS = 11
_ROWS_PER_BATCH = 1 << 18

BitPositions = tuple[int, ...]


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack 64-bit values into a bit matrix, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, n_flips) for n_flips in range(radius + 1))


@cache
def _bit_flip_masks(positions: BitPositions, fewest: int, most: int) -> np.ndarray:
    """Return all masks with ``fewest`` to ``most`` of ``positions`` set, by ascending popcount."""
    subsets = (
        subset for n in range(fewest, most + 1) for subset in combinations(positions, n)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], "u8").view(
        np.int64
    )


def _split_segments(partition: BitPositions) -> list[np.ndarray]:
    return np.array_split(partition, math.ceil(len(partition) / _SEGMENT_BITS))


def _project(bits: np.ndarray, segment: np.ndarray) -> np.ndarray:
    return bits[:, segment] @ (1 << np.arange(len(segment)))


def partition_count(n_fingerprints: int, distance: int) -> int:
    """Choose the number of bit partitions. Fewer, wider ones mean more probes, fewer candidates."""

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        radii = ((distance + 1 + i) // n_partitions - 1 for i in range(n_partitions))
        return sum(_hamming_ball_size(width, r) for r in radii) * (
            PROBE_COST + n_fingerprints / 2**width
        )

    return min(range(2, max(distance // 2 + 1, 2) + 1), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, rows: int, n_partitions: int
) -> list[BitPositions]:
    """Split the bits into evenly sized partitions, greedily adding the most correlated bit to each.

    ``cooccurrence[i, j]`` counts the rows with both bits set. Grouping correlated bits concentrates
    the skew in a few partitions, which fingerprints with a frequent value there can then skip.
    """
    mean = np.diag(cooccurrence) / max(rows, 1)
    std = np.sqrt(mean * (1 - mean)).clip(1e-9)
    correlation = np.abs(cooccurrence / max(rows, 1) - np.outer(mean, mean)) / np.outer(
        std, std
    )
    unassigned, partitions = list(range(BITS)), []
    for remaining in range(n_partitions, 0, -1):
        partition: list[int] = []
        for _ in range(len(unassigned) // remaining):
            partition.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, partition or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(tuple(partition))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds that find all matches, indexed by partition and query.

    ``costs[p, t + 1, q]`` is the cost of threshold t in partition p for query q, for t from -1 to
    the distance. A threshold of t uses t + 1 units, and a budget of distance + 1 is allocated.
    """
    _, n_thresholds, n_queries = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        totals = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(n_thresholds)
        ]
        backpointers.append(np.array([total.argmin(axis=0) for total in totals]))
        min_costs = np.array([total.min(axis=0) for total in totals])
    remaining_budget = np.full(n_queries, n_thresholds - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[remaining_budget, np.arange(n_queries)])
        remaining_budget = remaining_budget - allocations[-1]
    return np.array([remaining_budget, *reversed(allocations)]) - 1


def _generate_probes(
    items: np.ndarray, partition: BitPositions, threshold: int
) -> Iterator[Columns]:
    """Yield probe rows. The bucket key is the partition's bits, with all other bits set to 1."""
    other_bits = ~_bit_flip_masks(partition, len(partition), len(partition))
    masks = _bit_flip_masks(partition, 0, max(threshold, 0))
    for start, end in split_ranges_by_size(
        np.full(len(items), len(masks)), _ROWS_PER_BATCH
    ):
        item = items[start:end].repeat(len(masks))
        mask = np.tile(masks, end - start)
        yield item, item ^ mask | other_bits, mask == 0, np.full(
            len(item), threshold >= 0
        )


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions, with a histogram over all fingerprints for each of their segments."""

    distance: int
    rows: int
    partitions: list[BitPositions]
    histograms: np.ndarray

    @classmethod
    def fit(cls, fingerprints: DataFrame, distance: int) -> "SearchPlan":
        """Build a fixed-size plan from counts over all fingerprints in the ``item`` column."""

        def count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
            bits = to_bit_matrix(batch["item"].to_numpy()).astype(np.float64)
            return (bits.T @ bits).astype(np.int64)

        n_rows = fingerprints.count()
        cooccurrence = sum_batch_counts(fingerprints, count_bit_pairs, (BITS, BITS))
        partitions = group_correlated_bits(
            cooccurrence, n_rows, partition_count(n_rows, distance)
        )
        segments = [
            segment
            for partition in partitions
            for segment in _split_segments(partition)
        ]
        n_bins = 1 << _SEGMENT_BITS

        def count_segment_values(batch: pa.RecordBatch) -> np.ndarray:
            bits = to_bit_matrix(batch["item"].to_numpy())
            return np.array(
                [np.bincount(_project(bits, s), minlength=n_bins) for s in segments]
            )

        histograms = sum_batch_counts(
            fingerprints, count_segment_values, (len(segments), n_bins)
        )
        return cls(distance, n_rows, partitions, histograms)

    def candidates(self, queries: np.ndarray) -> np.ndarray:
        """Estimate candidate counts, indexed by partition, threshold (from 0) and query.

        Counts are exact within a segment; the segments of a partition are assumed independent.
        """
        bits = to_bit_matrix(queries)
        histograms = iter(self.histograms)
        radii = range(self.distance + 1)
        estimates = []
        for partition in self.partitions:
            counts_by_radius = [
                np.full(len(queries), 0.0 if r else self.rows) for r in radii
            ]
            for segment, histogram in zip(_split_segments(partition), histograms):
                bins, query_bins = np.arange(1 << len(segment))[:, None], _project(
                    bits, segment
                )
                masks_by_radius = (
                    _bit_flip_masks(tuple(range(len(segment))), r, r) for r in radii
                )
                fractions = [
                    histogram[bins ^ masks].sum(axis=1)[query_bins] / self.rows
                    for masks in masks_by_radius
                ]
                counts_by_radius = [
                    sum(fractions[n] * counts_by_radius[r - n] for n in range(r + 1))
                    for r in radii
                ]
            estimates.append(np.cumsum(counts_by_radius, axis=0))
        return np.array(estimates)

    def thresholds(self, queries: np.ndarray) -> np.ndarray:
        """Return the threshold of each partition for each query."""
        radii = range(self.distance + 1)
        probe_counts = np.array(
            [
                [_hamming_ball_size(len(partition), r) for r in radii]
                for partition in self.partitions
            ]
        )
        costs = self.candidates(queries) + PROBE_COST * probe_counts[:, :, None]
        return allocate_thresholds(np.pad(costs, [(0, 0), (1, 0), (0, 0)]))

    def probe(self, batches: Batches) -> Iterator[Columns]:
        """Index each item in one bucket per partition and probe the buckets within its threshold."""
        for batch in filter(len, batches):
            items = batch["item"].to_numpy()
            for partition, thresholds in zip(self.partitions, self.thresholds(items)):
                for threshold in np.unique(thresholds).tolist():
                    yield from _generate_probes(
                        items[thresholds == threshold], partition, threshold
                    )


def link_similar_fingerprints(
    fingerprints: DataFrame, distance: int, chunk_rows: int = 1024
) -> DataFrame:
    """Return edges (``item``, ``root``) connecting all distinct items within ``distance``.

    Each task reduces its verified matches to one edge per item, preserving connected components.
    """
    plan = SearchPlan.fit(fingerprints, distance)

    def assign_buckets(items: DataFrame) -> DataFrame:
        schema = "item long, bucket long, is_stored boolean, asks boolean"
        return map_partitions(items, plan.probe, schema)

    def verify_candidates(batches: Batches) -> Iterator[Columns]:
        for batch, bounds in align_batches_to_tiles(batches):
            items = batch["item"].to_numpy()
            tile_ids = np.arange(len(bounds) - 1).repeat(np.diff(bounds))
            index_rows = np.flatnonzero(batch["is_stored"])
            probe_rows = np.flatnonzero(batch["asks"])
            index_bounds = np.searchsorted(index_rows, bounds)
            candidate_starts = index_bounds[tile_ids[probe_rows]]
            candidate_counts = np.diff(index_bounds)[tile_ids[probe_rows]]
            edges = np.empty((2, 0), np.int64)
            for start, end in split_ranges_by_size(candidate_counts, _ROWS_PER_BATCH):
                counts = candidate_counts[start:end]
                left = items[probe_rows[start:end]].repeat(counts)
                offsets = (
                    candidate_starts[start:end] - counts.cumsum() + counts
                ).repeat(counts)
                right = items[index_rows[np.arange(len(left)) + offsets]]
                hamming_distances = np.bitwise_count((left ^ right).view(np.uint64))
                is_match = (hamming_distances <= distance) & (right < left)
                edges = np.array(
                    reduce_to_star_edges(
                        *np.hstack([edges, [left[is_match], right[is_match]]])
                    )
                )
            yield edges

    tiles = in_tiles(fingerprints, assign_buckets, chunk_rows)
    return map_partitions(tiles, verify_candidates, "item long, root long")
