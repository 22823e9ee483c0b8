"""Detect benchmark contamination in training documents with spaced seeds, using Spark built-ins.

A seed is the hash of the words that a mask selects from a span of text. Words at the mask's 0
positions are ignored, so a passage with substitutions still shares seeds with its source (Ma, Tromp
and Li, "PatternHunter", 2002). Document seeds are joined to benchmark seeds, and each hit is then
verified by comparing the surrounding words one by one.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.corpus import sanitize_text, without_documents
from strongroom.operators.bloom import BloomFilter
from strongroom.operators.skew import skew_join
from strongroom.sources.scratch import materialise

# Words are runs of letters and digits. Matching ignores case, punctuation and whitespace.
WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"

# Each seed row includes its context words; this limit keeps the broadcast under 100 MB.
MAX_BROADCAST_SEEDS = 300_000


@dataclass(frozen=True)
class SeedRule:
    """Overlap criteria and the spaced-seed masks used to detect overlaps.

    Two texts overlap if ``window`` consecutive words match with at most ``substitutions``
    mismatches. A benchmark item too short for that must match in full, and items with fewer than
    ``shortest_item`` words are ignored as insufficient evidence of contamination. Masks that could
    miss an overlap are rejected.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 7
    masks: tuple[str, ...] = ("1011111", "1110001101")

    def __post_init__(self):
        if not min(map(len, self.masks)) <= self.shortest_item <= self.agreeing:
            raise ValueError(
                "shortest_item must hold a mask, and be no longer than an overlap"
            )
        if self.window > 31 or any(mask.strip("0") != mask for mask in self.masks):
            raise ValueError(
                "a window has at most 31 words, and a mask begins and ends with 1"
            )
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"the masks miss a window whose words {replaced} are replaced"
                )

    @property
    def agreeing(self) -> int:
        """The minimum number of matching words in a window."""
        return self.window - self.substitutions

    @property
    def surroundings(self) -> range:
        """Word offsets, relative to the start of a seed, spanning every window that contains it."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _generate_seeds(rows: DataFrame, key: str, rule: SeedRule) -> DataFrame:
    """Return one seed row per text, position and mask, with the hashes of its context words."""
    words = F.regexp_extract_all(F.lower(sanitize_text()), F.lit(WORD_PATTERN), 0)
    hashed = rows.select(
        key, F.transform(words, lambda word: F.xxhash64(word)).alias("words")
    )
    last = f"size(words) - {min(map(len, rule.masks))}"
    positions = hashed.selectExpr(
        "*", f"explode(if({last} < 0, NULL, sequence(0, {last}))) AS at"
    )

    def words_at(offsets) -> str:
        return ", ".join(f"get(words, at + {offset})" for offset in offsets)

    # A mask that runs past the end of the text hashes fewer words; its rare hits fail verification.
    seeds = (
        f"xxhash64({n}, {words_at(_mask_offsets(mask))})"
        for n, mask in enumerate(rule.masks)
    )
    return positions.selectExpr(
        "*", f"explode(array({', '.join(seeds)})) AS seed"
    ).selectExpr(
        key,
        "seed",
        "at",
        "size(words) AS n_words",
        f"array({words_at(rule.surroundings)}) AS near",
    )


def _find_seed_hits(
    documents: DataFrame, benchmark: DataFrame, rule: SeedRule, broadcast_seeds: int
) -> DataFrame:
    item_seeds = _generate_seeds(benchmark, "item_id", rule).filter(
        F.col("n_words") >= rule.shortest_item
    )
    item_seeds = item_seeds.toDF(
        "item_id", "seed", "item_at", "item_words", "item_near"
    )
    item_seeds = materialise(item_seeds, "seeds")
    doc_seeds = _generate_seeds(documents, "doc_id", rule)
    if (seed_count := item_seeds.count()) <= broadcast_seeds:
        return doc_seeds.join(F.broadcast(item_seeds), "seed")
    return skew_join(
        BloomFilter(item_seeds.select("seed"), seed_count).candidates(doc_seeds),
        item_seeds,
        "seed",
    )


def _find_verified_hits(
    documents: DataFrame, benchmark: DataFrame, rule: SeedRule, broadcast_seeds: int
) -> DataFrame:
    """Return seed hits inside an overlap. ``verified`` is a bitmask of matching context words."""
    context_size = len(rule.surroundings)
    match_expr = " | ".join(
        f"if(near[{n}] = item_near[{n}], {1 << n}L, 0L)" for n in range(context_size)
    )
    window_exprs = (
        f"(equal & {2**rule.window - 1 << n}L)"
        for n in range(context_size - rule.window + 1)
    )
    min_matches = f"least({rule.agreeing}, item_words)"
    verified_expr = " | ".join(
        f"if(bit_count({bits}) >= {min_matches}, {bits}, 0L)" for bits in window_exprs
    )
    return (
        _find_seed_hits(documents, benchmark, rule, broadcast_seeds)
        # Explode a one-element array so Spark does not repeat the expression in the join condition.
        .selectExpr("*", f"explode(array({match_expr})) AS equal")
        .selectExpr("*", f"{verified_expr} AS verified")
        .filter("verified <> 0")
    )


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: SeedRule = SeedRule(),
    broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Find every overlapping alignment of a document with a benchmark item (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id`` and three zero-based word offsets for the matching span:
    ``start`` and exclusive ``end`` in the document, and ``item_start`` in the item. Null and empty
    texts never match. Rows with the same id, including null, are treated as one.

    Benchmark seeds are broadcast if there are at most ``broadcast_seeds`` of them. Otherwise, only
    the document seeds that pass a Bloom filter of the benchmark seeds are shuffled.
    """
    context_start = rule.surroundings.start
    return (
        _find_verified_hits(documents, benchmark, rule, broadcast_seeds)
        .groupBy("doc_id", "item_id", F.expr("at - item_at AS shift"))
        .agg(
            F.expr(
                f"min(at + {context_start} + bit_count((verified & -verified) - 1)) AS start"
            ),
            F.expr(f"max(at + {context_start} + length(bin(verified))) AS end"),
        )
        .selectExpr("doc_id", "item_id", "start", "end", "start - shift AS item_start")
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: SeedRule = SeedRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``longest_overlap`` for each input row.

    ``longest_overlap`` is measured in words. An empty benchmark flags no documents.
    """
    overlap_stats = (
        find_benchmark_overlaps(documents, benchmark, rule)
        .groupBy(F.col("doc_id").alias("leaky_id"))
        .agg(
            F.expr("count(DISTINCT struct(item_id)) AS n_items"),
            F.expr("max(end - start) AS longest_overlap"),
        )
    )
    flagged = documents.select("doc_id").join(
        overlap_stats, F.expr("doc_id <=> leaky_id"), "left"
    )
    return flagged.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0L) AS n_items",
        "coalesce(longest_overlap, 0L) AS longest_overlap",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: SeedRule = SeedRule()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns.

    Hits are deduplicated map-side by document id, so a passage shared by many items and documents
    shuffles only one row per document. Rows with the same id are kept or dropped together.
    """
    hits = _find_verified_hits(documents, benchmark, rule, MAX_BROADCAST_SEEDS)
    return without_documents(documents, hits.select("doc_id").distinct())
