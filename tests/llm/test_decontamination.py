"""Tests that spaced-seed matching finds the same overlaps as brute-force alignment."""

import random
import re
from itertools import combinations

import pytest

from strongroom.llm import decontamination
from strongroom.llm.decontamination import (
    SeedRule,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from strongroom.llm.queries import benchmark_contamination
from strongroom.sources.inputs import create_local_relation
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    collect_sorted_rows,
    sample_dir,
)


def benchmark(spark, items):
    return with_conflicting_columns(
        create_local_relation(spark, items, "item_id long, text string")
    )


def brute_force_alignments(texts, items):
    for doc_id, text in texts:
        for item_id, item in items:
            doc_words, item_words = text.split(), item.split()
            for shift in (
                range(-len(item_words), len(doc_words)) if len(item_words) >= 7 else ()
            ):
                aligned_positions = range(
                    max(shift, 0), min(len(item_words) + shift, len(doc_words))
                )
                matches = [
                    p
                    for p in aligned_positions
                    if doc_words[p] == item_words[p - shift]
                ]
                windows = (
                    [p for p in matches if start <= p < start + 13] for start in matches
                )
                overlap = [
                    p
                    for window in windows
                    if len(window) >= min(11, len(item_words))
                    for p in window
                ]
                if overlap:
                    yield doc_id, item_id, min(overlap), max(overlap) + 1, min(
                        overlap
                    ) - shift


@pytest.mark.parametrize("broadcast_seeds", [10**6, 0])
def test_overlaps_match_brute_force(spark, broadcast_seeds):
    rng = random.Random(1)
    items = [(n, prose(rng.randint(3, 40), n)) for n in range(12)]

    def make_contaminated_text(seed):
        item_words = rng.choice(items)[1].split()
        substitution_rate = rng.choice([0, 0.1, 0.2, 0.4])
        passage = [
            "other" if rng.random() < substitution_rate else word
            for word in item_words[rng.randrange(3) :]
        ]
        prefix = words(rng.randrange(4), seed)
        suffix = words(rng.randrange(4), seed + 500)
        return " ".join([*prefix, *passage, *suffix])

    texts = [(n, make_contaminated_text(n)) for n in range(100, 400)]
    overlaps = find_benchmark_overlaps(
        documents(spark, texts),
        benchmark(spark, items),
        broadcast_seeds=broadcast_seeds,
    )
    expected = list(brute_force_alignments(texts, items))
    assert 100 < len(expected) < 280
    assert_rows_equal(overlaps, expected)


def test_window_tolerates_two_substitutions_but_not_three(spark):
    item_words = words(13, 1)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = (
        " ".join("x" if n in positions else item_words[n] for n in range(13))
        for positions in substitutions
    )
    items = benchmark(spark, [(0, " ".join(item_words))])
    flagged = flag_contaminated(documents(spark, enumerate(texts)), items)
    assert_rows_equal(
        flagged.select("doc_id", "contaminated"),
        enumerate(len(positions) == 2 for positions in substitutions),
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SeedRule(masks=("111111",))


def test_classifies_edge_cases_and_preserves_clean_rows(spark):
    passage = prose(20, 5)
    items = [
        (1, passage),
        (1, passage),
        (None, passage),
        (2, None),
        (3, ""),
        (4, "one"),
    ]
    clean = [*enumerate(EDGE_CASE_TEXTS), (3, "one")]
    reformatted = passage.upper().replace(" ", "!!\n")
    contaminated = [
        (50, reformatted),
        (50, reformatted),
        (None, passage),
        (51, f"{EDGE_CASE_TEXTS[-1]} {passage}"),
    ]
    corpus = documents(spark, clean + contaminated)
    items = benchmark(spark, items)

    expected = [(n, False, 0, 0) for n, _ in clean] + [
        (n, True, 2, 20) for n, _ in contaminated
    ]
    assert_rows_equal(flag_contaminated(corpus, items), expected)
    assert_rows_equal(drop_contaminated(corpus, items), documents(spark, clean))


def test_drops_documents_matching_many_items_without_shuffling_pairs(
    spark, monkeypatch
):
    template = prose(20, 1)
    items = benchmark(
        spark, [(n, f"{template} {prose(5, n)}") for n in range(100, 300)]
    )
    corpus = documents(
        spark, [(n, f"{prose(5, n)} {template}") for n in range(300, 400)]
    )
    monkeypatch.setattr(
        decontamination, "without_documents", lambda documents, excluded: excluded
    )
    excluded = drop_contaminated(corpus, items)
    assert_rows_equal(excluded.select("doc_id"), zip(range(300, 400)))
    assert not re.search(r"hashpartitioning\([^)]*item_id", get_executed_plan(excluded))


def test_empty_inputs_have_no_overlaps(spark):
    rows = [(1, prose(20, 1))]
    assert (
        collect_sorted_rows(
            flag_contaminated(documents(spark, []), benchmark(spark, rows))
        )
        == []
    )
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1


def test_detects_sample_contamination_without_python_udfs_or_seed_shuffle(spark):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(item["text"]) for item in read_sample_rows("sf0.01", "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize(row["text"])
        for row in read_sample_rows("sf0.01", "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    result = benchmark_contamination(spark, sample_dir("sf0.01"))
    assert_rows_equal(result.select("doc_id", "contaminated"), expected)
    assert not re.search(
        r"Python|Arrow|Pandas|hashpartitioning\(seed", get_executed_plan(result)
    )
