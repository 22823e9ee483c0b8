"""Tests that pages round-trip through a WARC archive and lookups prune index blocks."""

import gzip
import re
import shutil
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from strongroom.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from strongroom.llm.warc.archive import (
    fetch_sites,
    fetch_urls,
    list_warc_files,
    write_archive,
)
from strongroom.llm.warc.index import find_index_blocks, url_key
from strongroom.sources.files import Folder
from strongroom.sources.inputs import create_local_relation
from tests.llm.samples import EDGE_CASE_TEXTS, pages, prose, read_sample_rows
from tests.support import assert_rows_equal, collect_sorted_rows

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9)
SHARED = "é" * 500
EDGE_CASE_URLS = (
    None,
    "",
    "not a url",
    "http://a.example/x\r\nWARC-Type: y",
    "http://é.example/ \x85",
)

PAGES = [
    *((n, f"https://site{n % 7}.example.com/{n}", prose(20, n)) for n in range(200)),
    *((n, "http://www.example.org/busy", SHARED) for n in range(200, 300)),
    *((n, f"http://example.org:8080/{n}", SHARED[:-1] + "e") for n in (300, 301)),
    *((400 + n, EDGE_CASE_URLS[n % 5], text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (500, "http://example.com.au/", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (500, "http://example.com.au/", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (None, "http://examples.com/", SHARED),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Write an archive with multiple record and index files and small blocks; return its path."""
    path = str(tmp_path_factory.mktemp("with space") / "archive")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_archive(
        pages(session, PAGES), path, CAPTURED_AT, file_bytes=8000, lines_per_block=8
    )
    return path


def test_pages_round_trip_and_large_duplicates_become_revisit_records(spark, archive):
    def build_expected_row(page_id, url, html):
        record_fields = (
            ("revisit", 299)
            if html == SHARED and page_id != 299
            else ("response", None)
        )
        return page_id, url, *record_fields, (html or "").encode()

    assert_rows_equal(
        fetch_urls(pages(spark, PAGES), archive),
        [build_expected_row(*page) for page in PAGES],
    )


def test_files_are_valid_warc_when_read_sequentially(archive):
    record_types = []
    files = list(Path(archive, "records").glob("*.warc.gz"))
    for file in files:
        with gzip.open(file) as stream:
            while version := stream.readline():
                lines = iter(stream.readline, b"\r\n")
                headers = dict(
                    line.removesuffix(b"\r\n").decode().split(": ", 1) for line in lines
                )
                block = stream.read(int(headers["Content-Length"]))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert re.fullmatch("<urn:uuid:.{36}>", headers["WARC-Record-ID"])
                assert headers["WARC-Date"] == "2024-05-06T07:08:09Z"
                assert headers["WARC-Type"] != "revisit" or block.endswith(b"\r\n\r\n")
                record_types.append(headers["WARC-Type"])
    assert (record_types.count("warcinfo"), record_types.count("revisit")) == (
        len(files),
        100,
    )
    assert record_types.count("response") == len(PAGES) - 100


def test_lookup_reads_only_index_blocks_for_key(spark, archive):
    def find_blocks(key):
        key_range_df = create_local_relation(
            spark, [(key, key)], "low string, high string"
        )
        return collect_sorted_rows(
            find_index_blocks(key_range_df, Folder(spark, archive)), "shard", "offset"
        )

    assert len(find_blocks("com,example,site3)/10")) == 1 and find_blocks("zzz)/") == []
    hot_key_blocks = find_blocks("org,example)/busy")
    assert 13 <= len(hot_key_blocks) <= 18 and len(dict(hot_key_blocks)) > 1


def test_fetch_sites_matches_only_host_and_subdomains_on_any_port(spark, archive):
    hosts_df = create_local_relation(
        spark, [("Example.com",), ("example.org",), ("nowhere",)], "host string"
    )
    assert_rows_equal(fetch_sites(hosts_df, archive).select("page_id"), zip(range(302)))


def test_url_key_returns_canonical_url_with_reversed_host(spark):
    expected_keys = {
        "https://user@WWW.Blog.example.com:443/A?y=1&x=2#top": "com,example,blog)/a?x=2&y=1",
        "http://example.com": "com,example)/",
        "http://example.com:8080?q": "com,example:8080)/?q",
        "example.com/a b": "com,example)/a%20b",
        None: ")/",
    }
    urls_df = create_local_relation(spark, zip(expected_keys), "url string")
    assert_rows_equal(
        urls_df.select("url", url_key(F.col("url"))), expected_keys.items()
    )


def test_ignores_orphan_files_and_raises_on_corrupt_records(spark, archive, tmp_path):
    archive_copy = shutil.copytree(archive, tmp_path / "copy")
    files = list(archive_copy.glob("records/*.warc.gz"))
    for name in ("records/lost.warc.gz", "index/lost.cdxj.gz", "index/lost.idx"):
        (archive_copy / name).write_bytes(b"cut off for the test")
    lookup_df = pages(spark, PAGES[:3])
    assert fetch_urls(lookup_df, str(archive_copy)).count() == 3
    files_df = list_warc_files(spark, str(archive_copy)).select("file", "n_bytes")
    assert_rows_equal(
        files_df, [(f"records/{file.name}", file.stat().st_size) for file in files]
    )

    for file in files:
        file.write_bytes(file.read_bytes()[1:])
    with pytest.raises(PythonException):
        fetch_urls(lookup_df, str(archive_copy)).collect()


def test_write_archive_allows_empty_input_and_rejects_overwrite(spark, target):
    write_archive(pages(spark, []), target, CAPTURED_AT)
    assert collect_sorted_rows(fetch_urls(pages(spark, PAGES), target)) == []
    with pytest.raises(FileExistsError):
        write_archive(pages(spark, PAGES), target, CAPTURED_AT)


def test_archived_pages_matches_reference_sql(spark, tmp_path):
    duplicated_pages = enumerate(read_sample_rows("sf0.01", "pages") * 2, 1000)
    rows = [(page_id, row["url"], row["html"]) for page_id, row in duplicated_pages]
    pages_df = pages(spark, rows[:300] + PAGES[:-2])
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    expected = (
        duckdb.connect().register("pages", pages_df.toArrow()).sql(ARCHIVED_PAGES_SQL)
    )
    result_df = archived_pages(spark, str(tmp_path))
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())
