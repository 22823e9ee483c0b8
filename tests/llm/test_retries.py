"""Tests that results are unchanged when each input task fails once after reading its partition."""

from datetime import datetime
from functools import partial

import pytest
from pyspark import TaskContext

from strongroom.llm.packing import packing_manifest
from strongroom.llm.sharding import assign_shards
from strongroom.llm.warc.archive import fetch_urls, list_warc_files, write_archive
from strongroom.sources.inputs import create_local_relation
from tests.llm.samples import prose
from tests.support import assert_rows_equal, collect_sorted_rows

TEXTS = [prose(150 + n % 40, n % 40) for n in range(100)]


def inject_transient_failure(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost for the test")

    return df.coalesce(2).mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize(
    "operator",
    [packing_manifest, partial(assign_shards, key="doc_id", weights=[1, 2, 3])],
    ids=["packing", "sharding"],
)
def test_assignments_are_deterministic_across_task_retries(spark, operator):
    documents_df = create_local_relation(
        spark, enumerate(TEXTS), "doc_id long, text string"
    )
    assert_rows_equal(
        operator(inject_transient_failure(documents_df)), operator(documents_df)
    )


def test_task_retries_do_not_duplicate_archived_pages(spark, target, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    rows = [(n, f"https://example.com/{n}", text) for n, text in enumerate(TEXTS)]
    pages_df = create_local_relation(
        spark, rows, "page_id long, url string, html string"
    )
    write_archive(
        inject_transient_failure(pages_df),
        target,
        datetime(2024, 5, 6),
        file_bytes=4000,
    )
    assert_rows_equal(
        fetch_urls(pages_df, target).selectExpr("page_id", "url", "string(payload)"),
        rows,
    )
    assert collect_sorted_rows(list_warc_files(spark, target), "sum(n_records)") == [
        (len(rows),)
    ]
