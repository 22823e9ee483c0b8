"""Assemble token ids and prefix counts for full texts from the results for distinct pieces.

Results match ``Tokenizer.encode(text, add_special_tokens=False)``, including that a special token
string inside a text is encoded as that special token.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np

from strongroom.llm.batches import split_ranges_by_size
from strongroom.llm.tokens.pieces import split_pieces
from strongroom.llm.tokens.vocabulary import Vocabulary

# Number of code points processed per batch, regardless of text length.
_CODE_POINTS_AT_ONCE = 2 << 20
# Longer texts are split into sections between a word and whitespace, which never splits a piece.
_SECTION = 1 << 18
_END_OF_WORD = re.compile(r"(?<=\S)[ \n]")


def _prefix_sums(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the cumulative sums of ``values`` with a leading zero."""
    sums = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=sums[1:])
    return sums


def _gather_in_text_order(
    values: np.ndarray, bounds: np.ndarray, piece_indices: np.ndarray
):
    """Gather the values of distinct pieces in text order and return them with their new bounds."""
    sizes = np.diff(bounds)[piece_indices]
    new_bounds = _prefix_sums(sizes)
    source_indices = np.repeat(
        (bounds[piece_indices] - new_bounds[:-1]).astype(np.int32), sizes
    )
    source_indices += np.arange(len(source_indices), dtype=np.int32)
    return values[source_indices], new_bounds


def _encode_ordinary(
    vocabulary: Vocabulary, texts: Sequence[str]
) -> Iterator[np.ndarray]:
    pieces = split_pieces(texts)
    last_tokens, counts = vocabulary.sweep(pieces.data, pieces.offsets)
    positions = pieces.offsets[1:] - 1
    bounds = _prefix_sums(counts[positions])
    ids, id_offsets = np.empty(bounds[-1], np.uint32), bounds[:-1]
    while len(positions):
        ids[id_offsets + counts[positions] - 1] = vocabulary.ids[last_tokens[positions]]
        has_more = counts[positions] > 1
        positions = (positions - vocabulary.lengths[last_tokens[positions]])[has_more]
        id_offsets = id_offsets[has_more]
    ids, bounds = _gather_in_text_order(ids, bounds, pieces.order)
    bounds = bounds[np.searchsorted(pieces.piece_bounds, pieces.text_bounds)]
    return (ids[start:end] for start, end in pairwise(bounds.tolist()))


def _count_ordinary_prefixes(
    vocabulary: Vocabulary, texts: Sequence[str]
) -> Iterator[np.ndarray]:
    pieces = split_pieces(texts)
    _, piece_counts = vocabulary.sweep(pieces.data, pieces.offsets)
    char_offsets = np.flatnonzero(np.append((pieces.data & 0xC0) != 0x80, True))
    piece_counts = piece_counts[char_offsets[1:] - 1]
    bounds = np.searchsorted(char_offsets, pieces.offsets)
    deltas = np.diff(piece_counts, prepend=np.int32(0))
    deltas[bounds[:-1]] = piece_counts[bounds[:-1]]
    counts = _prefix_sums(
        _gather_in_text_order(deltas, bounds, pieces.order)[0], np.int32
    )

    # Where truncation changes the trailing pieces, re-encode their text separately.
    ends = pieces.unstable_ends
    joined_text = "".join(texts)
    starts = pieces.piece_bounds[np.searchsorted(pieces.piece_bounds, ends - 1) - 1]
    tail_ids = _encode_ordinary(
        vocabulary, [joined_text[start:end] for start, end in zip(starts, ends)]
    )
    counts[ends] = counts[starts] + np.fromiter(map(len, tail_ids), np.int32)
    return (
        counts[start : end + 1] - counts[start]
        for start, end in pairwise(pieces.text_bounds)
    )


def _split_on_special_tokens(
    vocabulary: Vocabulary, texts: Sequence[str]
) -> list[list[tuple[str, str]]]:
    """Split each text into pairs of ordinary text and the following special token, or ``""``."""
    special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
    split = re.compile(f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})").split

    def iter_sections(parts: list[str]) -> Iterator[tuple[str, str]]:
        for text, special_token in zip(parts[::2], [*parts[1::2], ""]):
            start = 0
            while boundary := _END_OF_WORD.search(text, start + _SECTION):
                yield text[start : boundary.start()], ""
                start = boundary.start()
            yield text[start:], special_token

    return [list(iter_sections(split(text))) for text in texts]


def _process_in_batches(
    process_batch: Callable, vocabulary: Vocabulary, texts: Sequence[str]
) -> Iterator[np.ndarray]:
    for start, end in split_ranges_by_size(
        np.fromiter(map(len, texts), np.int64), _CODE_POINTS_AT_ONCE
    ):
        yield from process_batch(vocabulary, texts[start:end])


def encode(vocabulary: Vocabulary, texts: Sequence[str]) -> Iterator[np.ndarray]:
    """Yield the token ids of each text."""
    sections_by_text = _split_on_special_tokens(vocabulary, texts)
    ordinary_texts = [text for sections in sections_by_text for text, _ in sections]
    ordinary_ids = _process_in_batches(_encode_ordinary, vocabulary, ordinary_texts)
    for sections in sections_by_text:
        ids = []
        for _, special_token in sections:
            ids.append(next(ordinary_ids))
            if special_token:
                ids.append(np.uint32([vocabulary.special_ids[special_token]]))
        yield np.concatenate(ids)


def count_prefixes(
    vocabulary: Vocabulary, texts: Sequence[str]
) -> Iterator[np.ndarray]:
    """Yield each text's token counts for its first 0, 1, ... code points, encoded independently."""
    sections_by_text = _split_on_special_tokens(vocabulary, texts)
    # An incomplete special token is encoded as ordinary text.
    ordinary_texts = [
        text + special_token[:-1]
        for sections in sections_by_text
        for text, special_token in sections
    ]
    ordinary_counts = _process_in_batches(
        _count_ordinary_prefixes, vocabulary, ordinary_texts
    )
    for sections in sections_by_text:
        counts, running_total = [], np.int32(0)
        for text, special_token in sections:
            section_counts = next(ordinary_counts) + running_total
            counts.append(section_counts[: len(text) + len(special_token)])
            running_total = section_counts[len(text)] + bool(special_token)
        yield np.concatenate([*counts, [running_total]])
