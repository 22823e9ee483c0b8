"""Pack documents into training sequences, splitting only those that exceed the capacity.

The whole corpus is treated as one bin-packing problem. Only a histogram of piece lengths is
collected, so the plan's quality is independent of the number of executors and its size depends only
on the capacity. The plan reserves slots for each length, and pieces of that length are assigned to
them.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.batches import Columns, map_batches
from strongroom.llm.bin_patterns import (
    Patterns,
    best_fit_decreasing,
    reduce_by_dominance,
)
from strongroom.llm.corpus import select_texts
from strongroom.llm.numbering import add_group_row_number
from strongroom.llm.tokens.encoding import encode
from strongroom.llm.tokens.vocabulary import (
    DEFAULT_TOKENIZER,
    load_vocabulary,
    resolve_tokenizer_path,
)
from strongroom.sources.inputs import create_local_relation
from strongroom.sources.scratch import materialise

CAPACITY = 1024
END_ID = 2

_PLACEMENT_SCHEMA = (
    "length long, first_rank long, n_places long, per_sequence long,"
    " first_sequence long, first_offset long, by_dominance boolean"
)


def tokenize_and_split(
    documents: DataFrame,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    tokenizer: str = DEFAULT_TOKENIZER,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    uint32 token ids). Only a document's first piece can be shorter than ``capacity``. A null or
    empty text yields only ``end_id``, and duplicate rows yield duplicate pieces.
    """
    path = resolve_tokenizer_path(tokenizer)

    def encode_and_split(batch: pa.RecordBatch) -> Columns:
        encoded = encode(load_vocabulary(path), batch["text"].to_pylist())
        rows = []
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
            ids = np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
            boundaries = [
                0,
                *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
            ]
            for piece, (start, end) in enumerate(pairwise(boundaries)):
                rows.append(
                    (doc_id, piece, start, end - start, ids[start:end].tobytes())
                )
        return list(map(list, zip(*rows)))

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_texts(documents), encode_and_split, schema)


def _iter_placements(
    dominant_patterns: Patterns, best_fit_patterns: Patterns
) -> Iterator[tuple]:
    """Yield the piece rank range and target position for each length in each pattern."""
    next_rank, sequence_id = Counter(), 0
    for patterns in (dominant_patterns, best_fit_patterns):
        for lengths, n_bins in sorted(patterns.items(), reverse=True):
            offset = 0
            for length, run in groupby(lengths):
                per_sequence = len(list(run))
                yield length, next_rank[
                    length
                ], per_sequence * n_bins, per_sequence, sequence_id, offset, patterns is dominant_patterns
                next_rank[length] += per_sequence * n_bins
                offset += per_sequence * length
            sequence_id += n_bins


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``.

    Sequences that provably belong to an optimal packing are fixed first and flagged
    ``by_dominance``; the remaining pieces are packed by best-fit decreasing. Sequence ids start at
    0 and pieces are contiguous within a sequence. Pieces of equal length are assigned by a hash of
    their id, so the result is deterministic. Input columns are preserved, except that any named
    like the three output columns are replaced. Empty input produces no sequences.
    """
    pieces = materialise(pieces.drop("sequence_id", "offset", "by_dominance"), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    dominant_patterns, remaining_counts = reduce_by_dominance(length_counts, capacity)
    placements = _iter_placements(
        dominant_patterns, best_fit_decreasing(remaining_counts, capacity)
    )
    placements = create_local_relation(
        pieces.sparkSession, placements, _PLACEMENT_SCHEMA
    )

    piece_structs = pieces.selectExpr("struct(*) AS row", "length")
    return (
        add_group_row_number(
            piece_structs, "length", ["row.doc_id", "row.piece"], "rank"
        )
        .join(F.broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < first_rank + n_places")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
            "by_dominance",
        )
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into sequences: ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.expr(
        "array_sort(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def packing_manifest(documents: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack documents, replacing token ids with an ``ids_crc32`` checksum to avoid shuffling them."""
    pieces = tokenize_and_split(documents, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )
