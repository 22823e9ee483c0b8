"""Tests that prefix token counts match encoding each prefix with the reference tokenizer."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom.llm.queries import document_token_counts
from strongroom.llm.token_counts import (
    prefix_token_counts,
    tokens_in_prefix,
    total_tokens,
    truncate_to_budget,
)
from strongroom.llm.tokens import encoding
from strongroom.llm.tokens.encoding import count_prefixes, encode
from strongroom.llm.tokens.vocabulary import (
    DEFAULT_TOKENIZER,
    load_vocabulary,
    resolve_tokenizer_path,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, library_ids, read_sample_rows
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    collect_sorted_rows,
    sample_dir,
)

EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "'re",
    "'ll",
    "r",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "the",
    "ing",
    "é",
    "中",
]
EDGE_CASE_FRAGMENTS += ["😀", "1", "!", "<|", "<|endoftext|>", "a" * 70, "-" * 70]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=8
).map("".join)


def assert_matches_reference_tokenizer(texts):
    vocabulary = load_vocabulary(resolve_tokenizer_path(DEFAULT_TOKENIZER))
    assert [ids.tolist() for ids in encode(vocabulary, texts)] == list(
        map(library_ids, texts)
    )
    for text, counts in zip(texts, count_prefixes(vocabulary, texts), strict=True):
        assert counts.tolist() == [
            len(library_ids(text[:end])) for end in range(len(text) + 1)
        ]


@given(st.lists(TEXTS, max_size=5))
@settings(max_examples=200, deadline=None, derandomize=True, database=None)
def test_prefix_counts_match_reference_tokenizer(texts):
    assert_matches_reference_tokenizer(texts)


def test_chunked_encoding_matches_reference_tokenizer(monkeypatch):
    monkeypatch.setattr(encoding, "_SECTION", 3)
    monkeypatch.setattr(encoding, "_CODE_POINTS_AT_ONCE", 100)
    rng = random.Random(0)
    assert_matches_reference_tokenizer(
        ["".join(rng.choices(EDGE_CASE_FRAGMENTS[:-2], k=30)) for _ in range(30)]
    )


def test_counts_tokens_in_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    counts_df = prefix_token_counts(documents(spark, rows))
    assert_rows_equal(
        counts_df.select(
            "doc_id", total_tokens(), tokens_in_prefix(9), tokens_in_prefix(-1)
        ),
        [
            (doc_id, len(library_ids(text)), len(library_ids((text or "")[:9])), 0)
            for doc_id, text in rows
        ],
    )
    assert collect_sorted_rows(prefix_token_counts(documents(spark, []))) == []


@pytest.mark.parametrize("budget", [-1, 0, 2, 5])
def test_truncation_keeps_longest_prefix_within_budget(spark, budget):
    texts = [
        "",
        "An international understanding of characteristics",
        "😀😀😀 a",
        EDGE_CASE_TEXTS[6],
    ]

    def find_longest_prefix(text):
        prefixes = (text[:end] for end in range(len(text) + 1))
        return max(
            (p for p in prefixes if len(library_ids(p)) <= budget), key=len, default=""
        )

    truncated_df = truncate_to_budget(
        prefix_token_counts(documents(spark, enumerate(texts))), budget
    )
    assert_rows_equal(
        truncated_df,
        [
            (n, p, len(library_ids(p)))
            for n, p in enumerate(map(find_longest_prefix, texts))
        ],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(resolve_tokenizer_path("word_bpe_49k.json"))


def test_counts_sample_tokens_without_shuffle(spark):
    def build_expected_row(row):
        token_count = len(library_ids(row["text"]))
        return row["doc_id"], len(row["text"].encode()), token_count, token_count > 1024

    result_df = document_token_counts(spark, sample_dir("sf0.001"))
    rows = read_sample_rows("sf0.001", "documents")
    assert_rows_equal(
        result_df.drop("chars_within_limit"), map(build_expected_row, rows)
    )
    assert "Exchange" not in get_executed_plan(result_df)
