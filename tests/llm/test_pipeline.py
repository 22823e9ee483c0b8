"""End-to-end corpus pipeline tests, where each stage consumes the previous stage's output."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from strongroom.llm.corpus import read_table
from strongroom.sources.scratch import materialise
from tests.llm.samples import library_ids, read_sample_rows
from tests.support import assert_rows_equal, collect_sorted_rows, sample_dir


def test_pipeline_filters_redacts_and_packs_documents(spark, tmp_path):
    rows = read_sample_rows("sf0.01", "documents")
    high_quality_ids = {
        row["doc_id"] for row in read_sample_rows("sf0.01", "labels") if row["quality"]
    }
    texts = [
        row["text"]
        for row in rows
        if row["doc_id"] in high_quality_ids and 2000 < row["n_chars"] < 5000
    ]
    text_a, text_b, text_c = ("\n".join(text.split("\n")[::-2]) for text in texts[:3])
    injected_docs = {
        5001: text_a,
        5002: "BUY!! " * 200,
        5003: text_a.replace(". ", ".  ", 1),
        5004: f"{text_b} {read_sample_rows('sf0.01', 'benchmark')[0]['text']}",
        # Fake password, used only in this test.
        5005: f"{text_c} password: made-up-1234",
    }
    rows += [
        {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in injected_docs.items()
    ]
    pq.write_table(
        pa.Table.from_pylist([*rows, {"doc_id": 6000}]), tmp_path / "documents.parquet"
    )
    for table in ("labels", "benchmark"):
        shutil.copy(f"{sample_dir('sf0.01')}/{table}.parquet", tmp_path)

    documents_df, retained_ids_by_stage = (
        read_table(spark, str(tmp_path), "documents"),
        [],
    )
    input_dtypes = documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialise(stage(spark, documents_df, str(tmp_path)), name)
        rows_by_id = {row["doc_id"]: row for row in documents_df.collect()}
        assert documents_df.dtypes == input_dtypes
        retained_ids_by_stage.append(sorted(injected_docs.keys() & rows_by_id.keys()))
    assert retained_ids_by_stage == [
        [5001, 5003, 5004, 5005],
        [5001, 5004, 5005],
        [5001, 5005],
        [5001, 5005],
    ]
    assert rows_by_id[5001]["text"] == text_a and rows_by_id[5005]["text"].endswith(
        "password: [SECRET]"
    )
    assert (
        rows_by_id[5005]["n_chars"] == len(rows_by_id[5005]["text"])
        and len(rows_by_id) > 750
    )

    manifest_df = corpus_pipeline.run(spark, str(tmp_path))
    token_counts_df = manifest_df.groupBy("doc_id").sum("length")
    assert_rows_equal(
        token_counts_df,
        [
            (doc_id, len(library_ids(row["text"])) + 1)
            for doc_id, row in rows_by_id.items()
        ],
    )

    joined_df = corpus_pipeline.build_training_sequences(spark, str(tmp_path)).join(
        manifest_df, "sequence_id"
    )
    checksum_expr = "crc32(substring(ids, int(4 * offset + 1), int(4 * length)))"
    assert_rows_equal(
        joined_df.selectExpr("doc_id", checksum_expr),
        manifest_df.select("doc_id", "ids_crc32"),
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(f"{sample_dir('sf0.001')}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
