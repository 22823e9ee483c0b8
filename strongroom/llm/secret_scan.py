"""Detect and redact credentials in documents.

Three regexes match common credential formats. A token-efficiency test also detects keys in any
format: a BPE vocabulary has long tokens for natural language but not for random strings, so a
random string averages one or two characters per token, and natural language three or more.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.batches import Columns, ship_library_to_workers, map_batches
from strongroom.llm.corpus import select_texts
from strongroom.llm.tokens.vocabulary import resolve_tokenizer_path

# Finding kinds, in tie-breaking order for findings with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
PLACEHOLDER = "[SECRET]"

_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_SHORTEST_VALUE = 8
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX_KEY = re.compile(r"[0-9a-f]{32,}")

# Known false positives: strings that tokenize inefficiently but are not secrets.
_HEX = "[0-9A-Fa-f]"
_NAME = (
    r"(?:[A-Z]{0,4}(?:[a-z]{1,18})?(?:[A-Z]{1,5}[a-z]{2,18})*+[A-Z]{0,4}|[A-Z]{1,18})"
)
_ALLOWLIST_PATTERNS = {
    "digest": "|".join(
        f"(?:0x)?{_HEX}{{{digits}}}" for digits in (32, 40, 56, 64, 96, 128)
    ),
    "named digest": r"(?i:md5|sha-?(?:1|224|256|384|512))[-_].*",
    "UUID": rf"(?:[A-Za-z]+[-_/])*{_HEX}{{8}}(?:-{_HEX}{{4}}){{3}}-{_HEX}{{12}}",
    "ULID": r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "object id": "[0-9a-f]{24}",
    "number or time": r"[0-9TZ+/_-]+",
    "gene sequence": "[ACGTUN]+|[acgtun]+",
    "name or path": rf"(?:(?>{_NAME}[0-9]*(?![A-Za-z0-9]))(?:[+/_-]+|$))++",
}
_IS_ALLOWLISTED = re.compile(
    "|".join(f"(?:{pattern})" for pattern in _ALLOWLIST_PATTERNS.values())
).fullmatch
# Data URI prefix of base64-encoded audio, fonts, images and video.
_EMBEDDED_MEDIA = re.compile(r"data:(?:audio|font|image|video)/[\w.+-]+;base64,")

# The tokenizer's split pattern before BPE merges, for text without spaces or apostrophes.
_PRETOKENIZER_PATTERN = r"\p{L}+|\p{N}+|[^\p{L}\p{N}]+"

# A finding as (kind, start, end), in code point offsets with an exclusive end.
Span = tuple[str, int, int]


@cache
def _load_encoding(path: str) -> tiktoken.Encoding:
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        path, pat_str=_PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@dataclass(frozen=True)
class SecretScanner:
    """Secret scanner with a configurable token-efficiency test.

    The test checks runs of at least ``shortest`` base64 or base64url characters, skipping digests,
    identifiers and embedded media. It reports runs that average fewer than ``characters_per_token``
    when tokenized with the tiktoken rank file ``vocabulary``.
    """

    shortest: int = 20
    characters_per_token: float = 2.0
    vocabulary: str = "byte_bpe_50k.tiktoken"

    def _random_strings(self, text: str) -> Iterator[re.Match]:
        encode = _load_encoding(resolve_tokenizer_path(self.vocabulary)).encode_ordinary
        candidate_pattern = rf"([A-Za-z0-9+/_-]{{{self.shortest},}})(?:==?(?![\w=]))?"
        media_starts = {header.end() for header in _EMBEDDED_MEDIA.finditer(text)}
        for match in re.finditer(candidate_pattern, text):
            candidate = match[1]
            is_excluded = match.start() in media_starts or _IS_ALLOWLISTED(candidate)
            if not is_excluded and len(candidate) < self.characters_per_token * len(
                encode(candidate)
            ):
                yield match

    def find(self, text: str, values_only: bool = False) -> list[Span]:
        """Return findings sorted by start, omitting random strings fully covered by a regex match.

        An assignment span starts at its keyword, or at the assigned value if ``values_only`` is set.
        """
        assignments = (
            match
            for match in _ASSIGNMENT.finditer(text)
            if len(match[1]) >= _SHORTEST_VALUE
        )
        spans = [
            ("assign", *match.span(1 if values_only else 0)) for match in assignments
        ]
        spans += [("access", *match.span()) for match in _ACCESS_KEY.finditer(text)]
        spans += [("hex", *match.span()) for match in _HEX_KEY.finditer(text)]
        spans += [("random", *match.span()) for match in self._random_strings(text)]
        findings, max_end = [], 0
        for kind, start, end in sorted(spans, key=lambda span: span[1]):
            if kind != "random" or end > max_end:
                findings.append((kind, start, end))
            max_end = max(max_end, end)
        return findings

    def redact(self, text: str) -> str:
        """Replace each group of overlapping findings with one placeholder, preserving keywords."""
        parts, cursor = [], 0
        for _, start, end in self.find(text, values_only=True):
            if start >= cursor:
                parts += [text[cursor:start], PLACEHOLDER]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def find_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``) for each input row.

    Offsets are in code points and ends are exclusive; an assignment span covers keyword and value.
    Texts are scanned in full, and null or empty texts have no spans. No shuffle is required.
    """

    def scan(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], list(map(scanner.find, batch["text"].to_pylist()))

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return map_batches(select_texts(documents), scan, schema)


def redact_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Redact secrets in ``text``, preserving all rows, other columns and null texts."""
    ship_library_to_workers(documents.sparkSession)

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted = (text.as_py() and scanner.redact(text.as_py()) for text in texts)
        return pa.array(redacted, pa.string(), size=len(texts))

    return documents.withColumn("text", redact(F.make_valid_utf8("text")))
