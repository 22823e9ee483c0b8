"""The reduction never costs a bin, and packed sequences give the documents back."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import chain

import numpy as np
import pytest

from strongroom.llm.bin_patterns import best_fit_decreasing, reduce_by_dominance
from strongroom.llm.packing import (
    tokenize_and_split,
    pack_pieces,
    packing_manifest,
    sequences,
)
from strongroom.llm.queries import packed_pieces
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_sorted_rows, sample_dir


def compute_min_bins(sizes, capacity):
    @cache
    def best(left):
        """The fewest bins for the items, and the least filling of the last of them."""
        options = []
        for n, size in enumerate(left):
            bins, used = best(left[:n] + left[n + 1 :])
            options.append(
                (bins, used + size) if used + size <= capacity else (bins + 1, size)
            )
        return min(options, default=(0, capacity))

    return best(tuple(sorted(sizes)))[0]


def test_the_reduction_keeps_an_optimal_packing_within_reach():
    draw, bin_sizes = random.Random(0), Counter()
    for _ in range(1500):
        capacity = draw.choice([12, 30, 100])
        low, high = draw.choice([(1, capacity), (capacity // 5, capacity * 3 // 5)])
        sizes = [draw.randint(low, high) for _ in range(draw.randrange(10))]
        fixed, rest = reduce_by_dominance(Counter(sizes), capacity)
        assert Counter(chain(*fixed.elements())) + rest == Counter(sizes)
        assert all(sum(contents) <= capacity for contents in fixed)
        optimum = compute_min_bins(sizes, capacity)
        assert fixed.total() + compute_min_bins(rest.elements(), capacity) == optimum
        bin_sizes.update(map(len, fixed))
    assert min(bin_sizes[1], bin_sizes[2], bin_sizes[3]) > 100


def test_best_fit_on_counts_equals_best_fit_item_by_item():
    draw = random.Random(1)
    for _ in range(300):
        sizes, bins = draw.choices(draw.sample(range(1, 41), 6), k=60), []
        for size in sorted(sizes, reverse=True):
            used = max((used for used in bins if used + size <= 40), default=0)
            if used:
                bins.remove(used)
            bins.append(used + size)
        patterns = best_fit_decreasing(Counter(sizes), 40)
        assert sorted(map(sum, patterns.elements())) == sorted(bins)
        assert sorted(chain(*patterns.elements())) == sorted(sizes)


def test_the_plan_does_not_grow_with_the_corpus():
    draw = random.Random(2)
    fixed, rest = reduce_by_dominance(
        {n: draw.randrange(10**10) for n in range(1, 1025)}, 1024
    )
    assert len(fixed) + len(best_fit_decreasing(rest, 1024)) < 5 * 1024


def test_odd_documents_come_back_from_their_sequences(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "a" + " a" * 1022),
        (21, " a" * 1024),
    ]
    packed = pack_pieces(tokenize_and_split(documents(spark, rows)))
    stored = {
        n: np.frombuffer(ids, "<u4").tolist()
        for n, ids, *_ in collect_sorted_rows(sequences(packed))
    }
    restored = defaultdict(list)
    for piece in packed.orderBy("doc_id", "piece").collect():
        assert piece.start == len(restored[piece.doc_id])
        assert piece.length == 1024 or piece.piece == 0
        restored[piece.doc_id] += stored[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    assert restored == {n: [*library_ids(text), 2] for n, text in rows}
    assert max(map(len, stored.values())) == 1024


def test_many_equal_pieces_are_placed_alike_under_any_partitioning(spark, configure):
    pieces = spark.range(3000).selectExpr(
        "id div 2 AS doc_id", "0 AS piece", "300 AS length"
    )
    pieces = with_conflicting_columns(pieces)
    places = collect_sorted_rows(
        pack_pieces(pieces), "sequence_id", "offset", "doc_id", "rank"
    )
    assert sorted(place[:2] for place in places) == [
        (n // 3, n % 3 * 300) for n in range(3000)
    ]
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_sorted_rows(
            pack_pieces(pieces.repartition(5)),
            "sequence_id",
            "offset",
            "doc_id",
            "rank",
        )
        == places
    )


def test_no_documents_give_no_pieces_and_an_oversized_piece_is_refused(spark):
    assert collect_sorted_rows(packing_manifest(documents(spark, []))) == []
    with pytest.raises(ValueError, match="no length from 1 to 1024"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 1025 AS length"))


def test_the_sample_is_packed_close_to_its_lower_bound(spark):
    packed = packed_pieces(spark, sample_dir("sf0.001"))
    expected, tokens = [], 0
    for row in read_sample_rows("sf0.001", "documents"):
        ids = np.array([*library_ids(row["text"]), 2], "<u4")
        tokens += len(ids)
        for n, piece in enumerate(
            np.split(ids, range(len(ids) - 1024, 0, -1024)[::-1])
        ):
            expected.append((row["doc_id"], n, len(piece), zlib.crc32(piece)))
    assert_rows_equal(packed.select("doc_id", "piece", "length", "ids_crc32"), expected)
    assert packed.select("sequence_id").distinct().count() <= 1.04 * math.ceil(
        tokens / 1024
    )
