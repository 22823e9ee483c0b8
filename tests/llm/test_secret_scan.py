"""Secret patterns and the token-efficiency test. Every credential here is made up for the test."""

import base64
import hashlib
import random
import re
import string
import uuid

import pytest

from strongroom.llm.queries import secret_findings
from strongroom.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from tests.llm.samples import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    collect_sorted_rows,
    sample_dir,
)

SCANNER = SecretScanner()
RANDOM_KEY = "q7Zk2XvB9mTr4LwYp8HcN3sJ"


def find_pattern_spans(text):
    keywords = "(password|passwd|secret|token|api_?key)"
    pattern = keywords + r"""["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    assignments = re.finditer(pattern, text, re.ASCII | re.IGNORECASE)
    spans = [("assign", *match.span()) for match in assignments if len(match[2]) >= 8]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 16),
        ("hex", "[0-9a-f]+", 32),
    ):
        spans += [
            (kind, *m.span())
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_reference_regexes():
    fragments = [
        "token",
        "Api_Key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "é😀",
        "AKIA",
        "ABC123",
        "01ab" * 4,
    ]
    rng = random.Random(0)
    for _ in range(5000):
        text = "".join(rng.choices(fragments, k=12))
        assert [
            span for span in SCANNER.find(text) if span[0] != "random"
        ] == find_pattern_spans(text)


@pytest.mark.parametrize("extra", ["", "+/", "-_"])
@pytest.mark.parametrize("length", [20, 32, 40, 64])
def test_detects_full_span_of_random_strings(extra, length):
    rng = random.Random(length)
    alphabet = string.ascii_letters + string.digits + extra
    keys = ("".join(rng.choices(alphabet, k=length)) for _ in range(500))
    assert (
        sum(SCANNER.find(f"é {key}.") == [("random", 2, 2 + length)] for key in keys)
        >= 490
    )


def test_ignores_digests_and_identifiers():
    digest = hashlib.sha256(b"made up")
    non_secrets = [
        digest.hexdigest().upper(),
        f"sha256-{base64.b64encode(digest.digest()).decode()}",
        f"order-{uuid.UUID(bytes=digest.digest()[:16])}",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "2024-03-09T10-15-00-123456Z",
        "getHTTPResponseCodeOrDefault2",
        "SPARK_SQL_MAX_PARTITION_BYTES",
        "/usr/lib/x86_64-linux-gnu/qt5/v2/a1",
        "Donaudampfschifffahrtsgesellschaft",
    ]
    assert SCANNER.find(" ".join(non_secrets)) == []


def test_scans_very_long_repetitive_strings():
    for fragment in ("a", "aB", "Abc", "a-", "1", "token ", "A1_"):
        assert len(SCANNER.find(fragment * 50_000 + "+Z9z")) <= 2


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = f'{EDGE_CASE_TEXTS[-1]} token = "{"0123abcd" * 4}" {RANDOM_KEY}'
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one")]
    documents_df = documents(
        spark, [*clean_rows, (20, long_text), (None, f"😀 secret={RANDOM_KEY}")]
    )
    assert_rows_equal(
        find_secrets(documents_df).selectExpr("doc_id", "spans.kind"),
        [
            *((doc_id, []) for doc_id, _ in clean_rows),
            (20, ["assign", "hex", "random"]),
            (None, ["assign"]),
        ],
    )
    redacted_rows = [
        (20, f'{EDGE_CASE_TEXTS[-1]} token = "[SECRET]" [SECRET]'),
        (None, "😀 secret=[SECRET]"),
    ]
    assert_rows_equal(
        redact_secrets(documents_df), documents(spark, clean_rows + redacted_rows)
    )
    assert collect_sorted_rows(find_secrets(redact_secrets(documents(spark, [])))) == []


def test_scans_sample_without_shuffle_or_false_positives(spark):
    def build_expected_row(row):
        spans = find_pattern_spans(row["text"])
        spans_str = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (spans_str.count(kind) for kind in ("assign", "access", "hex"))
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(spans_str.encode()).hexdigest(),
            spans_str,
        )

    result_df = secret_findings(spark, sample_dir("sf0.01"))
    assert_rows_equal(
        result_df, map(build_expected_row, read_sample_rows("sf0.01", "documents"))
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_ignores_dna_sequences_and_image_data_uris():
    rng, scanner = random.Random(0), SecretScanner()
    dna_sequence = "".join(rng.choices("ACGT", k=100_000))
    payload = base64.b64encode(rng.randbytes(300)).decode()
    assert scanner.find(f"{dna_sequence} data:image/png;base64,{payload}") == []
    assert scanner.find(f"data:text/plain;base64,{payload}") == [
        ("random", 23, 23 + len(payload))
    ]


def test_assignment_span_includes_keyword_but_only_value_is_redacted(spark, tmp_path):
    text = f'é Token = "{"0123abcd" * 4}"'
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    spans_str = "assign:2:43,hex:11:43"
    digest = hashlib.sha256(spans_str.encode()).hexdigest()
    assert_rows_equal(
        secret_findings(spark, str(tmp_path)), [(1, 1, 0, 1, digest, spans_str)]
    )
    assert SCANNER.redact(text) == 'é Token = "[SECRET]"'
