"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

A piece is a run of letters, of digits or of other symbols with an optional leading space, a run of
whitespace, or an English contraction. Most pieces in a batch repeat, so they are deduplicated.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

# Suffixes that form a single piece with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _LETTER, _DIGIT, _MARK, _SPACE = range(5)
_kind_cache = np.full(0x110000, _UNKNOWN, np.uint8)


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded pieces. Positions are code point offsets into the concatenated texts."""

    # UTF-8 bytes of the distinct pieces, and their start offsets followed by the final end offset.
    data: np.ndarray
    offsets: np.ndarray
    # For each piece in text order, its index among the distinct pieces.
    order: np.ndarray
    # Boundary positions of the pieces and of the texts.
    piece_bounds: np.ndarray
    text_bounds: np.ndarray
    # Positions where truncating the text would change how it is split into pieces.
    unstable_ends: np.ndarray


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points, probing the tokenizer on cache misses to match its Unicode version."""
    kinds = _kind_cache[code_points]
    if kinds.all():
        return kinds
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code_point in np.unique(code_points[kinds == _UNKNOWN]):
        for kind, probe_char in (
            (_SPACE, "\t"),
            (_LETTER, "a"),
            (_DIGIT, "1"),
            (_MARK, "!"),
        ):
            if len(pre_tokenize(probe_char + chr(code_point))) == 1:
                _kind_cache[code_point] = kind
    return _kind_cache[code_points]


def split_pieces(texts: Sequence[str]) -> Pieces:
    """Split texts into pieces, matching the ``ByteLevel`` pre-tokenizer."""
    joined_text = "".join(texts)
    code_points = np.frombuffer(f"{joined_text} ".encode("utf-32-le"), np.uint32)
    kinds = _classify_code_points(code_points)
    text_bounds = np.cumsum([0, *map(len, texts)])
    is_text_boundary = np.zeros(len(code_points), bool)
    is_text_boundary[text_bounds] = True
    is_start = is_text_boundary.copy()
    is_start[1:] |= kinds[1:] != kinds[:-1]

    # Split off the last character of a whitespace run. If it is a space, it joins the next piece.
    is_space = kinds == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:])
    unstable_ends = [last_spaces[~is_start[last_spaces]] + 1]
    is_start[last_spaces] = True
    is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start)
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_boundary[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        unstable_ends += [matches + length for length in range(2, len(suffix) + 1)]

    utf8_bytes = np.frombuffer(f"{joined_text} ".encode(), np.uint8)
    piece_bounds = np.flatnonzero(is_start)
    is_start_byte = (utf8_bytes & 0xC0) != 0x80
    is_start_byte[is_start_byte.copy()] = is_start
    buffers = [
        None,
        pa.py_buffer(np.flatnonzero(is_start_byte)),
        pa.py_buffer(utf8_bytes),
    ]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(piece_bounds) - 1, buffers)
    pieces = pieces.dictionary_encode()
    _, offsets, dictionary_data = pieces.dictionary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(pieces.dictionary) + 1)
    return Pieces(
        np.frombuffer(dictionary_data, np.uint8, offsets[-1]),
        offsets,
        pieces.indices.to_numpy(),
        piece_bounds,
        text_bounds,
        np.concatenate(unstable_ends),
    )
