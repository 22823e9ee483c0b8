"""Dynamic programming algorithm that encodes all prefixes of a piece in a single pass.

Dropping the last token of a BPE encoding leaves the encoding of the remaining bytes, and a token
sequence is a valid encoding if and only if every adjacent pair is (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). So among the tokens that match the end of a prefix, exactly
one can follow the last token of the preceding bytes. It is the prefix's last token, and the
prefix's token count is one more than that of the preceding bytes.
"""

import json
import os
from functools import cache, cached_property, lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bytes that map to themselves in a tokenizer file; the rest map to code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NUM_BYTE_TOKENS = 256
# Longer pieces are too rare to benefit from vectorization, so they are processed individually.
_LONG_PIECE_THRESHOLD = 128


def resolve_tokenizer_path(name: str) -> str:
    """Return ``name`` if it includes a directory, otherwise its path under ``TOKENIZER_DIR``."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get, ("dropout", "ignore_merges", "end_of_word_suffix")
    )
    for token in spec["added_tokens"]:
        unsupported_options += map(token.get, ("lstrip", "rstrip", "single_word"))
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


class Vocabulary:
    """Array representation of a byte-level BPE file from the ``tokenizers`` library.

    Internally, a token is a byte value or 256 plus its merge rank; ``ids`` maps these to the
    file's token ids.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._path = path
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }

        spare_code_points = iter(range(_NUM_BYTE_TOKENS, 2 * _NUM_BYTE_TOKENS))
        alphabet = [
            chr(byte if byte in _PRINTABLE_BYTES else next(spare_code_points))
            for byte in range(_NUM_BYTE_TOKENS)
        ]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self._spellings = [*alphabet, *map("".join, merges)]
        token_by_text = {
            token_text: token for token, token_text in enumerate(self._spellings)
        }
        self.ids = np.array(
            [spec["model"]["vocab"][s] for s in self._spellings], np.uint32
        )
        self.lengths = np.array(list(map(len, self._spellings)))

        merge_pairs = [(-1, -1)] * _NUM_BYTE_TOKENS + [
            (token_by_text[left], token_by_text[right]) for left, right in merges
        ]
        self._left, self._right = np.array(merge_pairs).T.copy()
        left = self._left[_NUM_BYTE_TOKENS:]
        right = self._right[_NUM_BYTE_TOKENS:]
        num_merges = len(merges)
        self._merges = pd.Index(left << 32 | right)
        ranks = _NUM_BYTE_TOKENS + np.arange(num_merges)
        if (np.maximum(left, right) >= ranks).any() or not self._stay_apart(
            left, right, ranks
        ).all():
            raise ValueError(
                f"the merges of {path} are not in the order in which they apply"
            )
        self._index_endings(token_by_text)

    def _index_endings(self, token_by_text: dict[str, int]) -> None:
        """Build a trie of reversed tokens, whose first 256 nodes are the byte tokens."""
        edges: dict[int, int] = {}
        longest_match = list(range(_NUM_BYTE_TOKENS))
        shorter_match = [-1] * _NUM_BYTE_TOKENS
        for token_text in self._spellings[_NUM_BYTE_TOKENS:]:
            node = token_by_text[token_text[-1]]
            for depth in range(2, len(token_text) + 1):
                parent = node
                node = edges.setdefault(
                    parent << 8 | token_by_text[token_text[-depth]], len(longest_match)
                )
                if node == len(longest_match):
                    longest_match.append(
                        token_by_text.get(token_text[-depth:], longest_match[parent])
                    )
            shorter_match.append(longest_match[parent])
        self._trie = pd.Index(list(edges), np.int64)
        self._longest, self._shorter = np.array(longest_match), np.array(shorter_match)

    def _longest_ending(
        self, data: np.ndarray, positions: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the longest token ending at each position, limited to ``max_lengths`` bytes."""
        nodes = data[positions].astype(np.int64)
        active, depth = np.arange(len(positions)), 1
        while len(active := active[max_lengths[active] > depth]):
            children = self._trie.get_indexer(
                nodes[active] << 8 | data[positions[active] - depth]
            )
            active, depth = active[children >= 0], depth + 1
            nodes[active] = _NUM_BYTE_TOKENS + children[children >= 0]
        return self._longest[nodes]

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, merge_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge before ``merge_limit`` crosses the boundary of each token pair.

        The tokens' own merges are undone in reverse order. On equal ranks, the left merge applies
        first.
        """
        is_separate = np.ones(len(left), bool)
        active = np.arange(len(left))
        while len(active):
            ranks = self._merges.get_indexer(left << 32 | right)
            would_merge = (ranks >= 0) & (_NUM_BYTE_TOKENS + ranks < merge_limit)
            is_separate[active[would_merge]] = False
            remaining = np.flatnonzero(
                ~would_merge
                & ((left >= _NUM_BYTE_TOKENS) | (right >= _NUM_BYTE_TOKENS))
            )
            active = active[remaining]
            left = left[remaining]
            right = right[remaining]
            left_is_later = left > right
            merge_limit = np.where(left_is_later, left, right + 1)
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return is_separate

    def _last_tokens(
        self,
        data: np.ndarray,
        last_tokens: np.ndarray,
        positions: np.ndarray,
        prefix_length: int,
    ):
        """Return the last token of each ``prefix_length``-byte prefix, given all shorter ones."""
        candidates = self._longest_ending(
            data, positions, np.full(len(positions), prefix_length)
        )
        active = np.flatnonzero(self.lengths[candidates] < prefix_length)
        while len(active := active[candidates[active] >= _NUM_BYTE_TOKENS]):
            previous_tokens = last_tokens[
                positions[active] - self.lengths[candidates[active]]
            ]
            pair_indices, pairs = pd.factorize(
                previous_tokens << 32 | candidates[active]
            )
            no_limit = np.full(len(pairs), len(self.ids))
            active = active[
                ~self._stay_apart(pairs >> 32, pairs & 0xFFFFFFFF, no_limit)[
                    pair_indices
                ]
            ]
            candidates[active] = self._shorter[candidates[active]]
        return candidates

    @cached_property
    def _can_follow(self):
        tokenize = Tokenizer.from_file(self._path).model.tokenize
        token_texts = self._spellings

        @lru_cache(1 << 16)
        def is_valid_pair(left: int, right: int) -> bool:
            pair = [token_texts[left], token_texts[right]]
            return [token.value for token in tokenize("".join(pair))] == pair

        return is_valid_pair

    def _sweep_one(self, piece: np.ndarray) -> tuple[list[int], list[int]]:
        positions = np.arange(len(piece))
        last_tokens, counts = [-1], [0]
        for prefix_length, token in enumerate(
            self._longest_ending(piece, positions, positions + 1).tolist(), 1
        ):
            token_start = prefix_length - self.lengths.item(token)
            while token_start and not self._can_follow(last_tokens[token_start], token):
                token = self._shorter.item(token)
                token_start = prefix_length - self.lengths.item(token)
            last_tokens.append(token)
            counts.append(counts[token_start] + 1)
        return last_tokens[1:], counts[1:]

    def sweep(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last token and the token count for every byte prefix of every piece.

        Pieces advance in lockstep, one byte at a time, and identical prefixes are computed once.
        """
        last_tokens = np.empty(len(data), np.int64)
        counts = np.zeros(len(data), np.int32)
        starts, ends = offsets[:-1], offsets[1:]
        is_long = ends - starts > _LONG_PIECE_THRESHOLD
        for start, end in zip(starts[is_long], ends[is_long]):
            last_tokens[start:end], counts[start:end] = self._sweep_one(data[start:end])

        positions = starts[~is_long]
        ends = ends[~is_long]
        prefix_length = 1
        prefix_ids = np.zeros(len(positions), np.int64)
        while len(positions):
            prefix_ids, distinct_prefixes = pd.factorize(
                prefix_ids << 8 | data[positions]
            )
            distinct_positions = np.empty(len(distinct_prefixes), np.int64)
            distinct_positions[prefix_ids] = positions
            tokens = self._last_tokens(
                data, last_tokens, distinct_positions, prefix_length
            )
            token_lengths = self.lengths[tokens]
            previous_counts = np.where(
                token_lengths < prefix_length,
                counts[distinct_positions - token_lengths],
                0,
            )
            last_tokens[positions], counts[positions] = (
                tokens[prefix_ids],
                previous_counts[prefix_ids] + 1,
            )
            remaining = np.flatnonzero(positions + 1 < ends)
            positions = positions[remaining] + 1
            ends = ends[remaining]
            prefix_ids = prefix_ids[remaining]
            prefix_length = prefix_length + 1
        return last_tokens, counts


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer file, cached per process."""
    return Vocabulary(path)
