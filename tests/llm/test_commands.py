"""End-to-end tests of the corpus CLI, from a crawl to shards of training sequences."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from strongroom.llm.cli import main
from strongroom.llm.packing import END_ID
from strongroom.llm.secret_scan import PLACEHOLDER
from strongroom.sources.inputs import create_local_relation
from tests.llm.samples import documents, library_ids, pages, prose
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands @ to the test directory and returns the output path."""

    def run_command(command_line):
        arguments = [arg.replace("@", f"{tmp_path}/") for arg in command_line.split()]
        main(arguments)
        return arguments[2]

    return run_command


def test_pipeline_converts_crawl_to_shards_of_clean_articles(spark, tmp_path, run):
    clean_text = prose(60, 1)
    benchmark_text = prose(60, 2)
    # The password is a dummy value for this test.
    texts = [
        clean_text,
        clean_text.replace("e", "E"),
        benchmark_text,
        "password=hunter2222",
    ]
    crawl = (
        (n, f"https://example.com/{n}", f"<article><p>{t}") for n, t in enumerate(texts)
    )
    pages(spark, crawl).write.parquet(f"{tmp_path}/crawl")
    create_local_relation(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/exam")

    run("archive @crawl @archive --captured-at 2024-05-06")
    run("fetch @crawl @pages --archive @archive")
    run("extract @pages @documents")
    run("dedup @documents @distinct")
    run("decontaminate @distinct @unseen --benchmark @exam")
    run("redact @unseen @safe")
    run("pack @safe @sequences")
    shards = spark.read.parquet(
        run("shard @sequences @shards --key sequence_id --weights 0 1")
    )

    ((shard, doc_ids, token_bytes),) = collect_sorted_rows(
        shards, "shard", "doc_ids", "ids"
    )
    expected = [
        *library_ids(clean_text),
        END_ID,
        *library_ids(f"password={PLACEHOLDER}"),
        END_ID,
    ]
    assert (shard, doc_ids, np.frombuffer(token_bytes, "<u4").tolist()) == (
        1,
        [0, 3],
        expected,
    )


def test_existing_output_is_not_overwritten(spark, tmp_path, run):
    documents(spark, [(1, "one two three")]).write.parquet(f"{tmp_path}/documents")
    output = run("truncate @documents @cut --budget 2")
    with pytest.raises(AnalysisException):
        run("truncate @documents @cut --budget 1")
    assert collect_sorted_rows(spark.read.parquet(output)) == [(1, "one two", 2)]
