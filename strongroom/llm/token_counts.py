"""Exact token counts for every prefix of every document.

The counts are computed once and can be persisted. The token count of a truncated text and the
longest prefix within a budget are then SQL lookups. Token offsets from the full text are not
enough: truncating mid-word changes the preceding tokens, so the counts are not even monotonic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.llm.batches import Columns, list_array, map_batches
from strongroom.llm.corpus import select_texts
from strongroom.llm.tokens.encoding import count_prefixes
from strongroom.llm.tokens.vocabulary import (
    DEFAULT_TOKENIZER,
    load_vocabulary,
    resolve_tokenizer_path,
)


def prefix_token_counts(
    documents: DataFrame, tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``prefix_tokens`` array for each input row.

    ``prefix_tokens[k]`` is the token count of the first k code points when encoded on their own.
    A null text is treated as empty and has the counts ``[0]``. Texts of any length are counted in
    full, duplicate rows are preserved, and no shuffle is required.
    """
    tokenizer_path = resolve_tokenizer_path(tokenizer)

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        counts = list(
            count_prefixes(load_vocabulary(tokenizer_path), batch["text"].to_pylist())
        )
        return [
            *batch.columns,
            list_array(np.concatenate(counts), list(map(len, counts))),
        ]

    schema = "doc_id long, text string, prefix_tokens array<int>"
    return map_batches(select_texts(documents), count_tokens, schema)


def total_tokens(counts_col: str = "prefix_tokens") -> Column:
    """Return the token count of the full text."""
    return F.element_at(counts_col, -1).cast("long")


def tokens_in_prefix(
    prefix_length: Column | int, counts_col: str = "prefix_tokens"
) -> Column:
    """Return the token count of the text truncated to ``prefix_length`` code points."""
    position = F.least(
        F.greatest(F.lit(prefix_length), F.lit(0)), F.size(counts_col) - 1
    )
    return F.get(counts_col, position.cast("int")).cast("long")


def longest_prefix_within(
    budget: Column | int, counts_col: str = "prefix_tokens"
) -> Column:
    """Return the length in code points of the longest prefix within ``budget`` tokens, or 0."""
    exceeds_budget = F.transform(F.reverse(counts_col), lambda count: count > budget)
    longest_length = F.size(counts_col) - F.nullif(
        F.array_position(exceeds_budget, False), F.lit(0)
    )
    full_length = F.when(total_tokens(counts_col) <= budget, F.size(counts_col) - 1)
    return F.coalesce(full_length, longest_length, F.lit(0)).cast("long")


def truncate_to_budget(counts_df: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate the texts from ``prefix_token_counts`` to at most ``budget`` tokens.

    Returns ``doc_id``, ``text`` and ``n_tokens``.
    """
    with_length_df = counts_df.withColumn("characters", longest_prefix_within(budget))
    return with_length_df.select(
        "doc_id",
        F.left("text", "characters").alias("text"),
        tokens_in_prefix(F.col("characters")).alias("n_tokens"),
    )
