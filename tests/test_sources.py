"""Tests for source systems, CSV folders, batch tables and scratch space."""

from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from strongroom.plans.raw.ingest import SourceNames, convert_landing, land_sources
from strongroom.plans.raw.queries import raw_card
from strongroom.sources import files
from strongroom.sources.batch_tables import AppendTable, ChangeTable
from strongroom.sources.catalog import BASE_CARD
from strongroom.sources.csv_folders import read_csv, write_csv
from strongroom.sources.inputs import (
    find_available_tables,
    create_local_relation,
    read_input,
)
from strongroom.sources.scratch import new_scratch_folder
from tests.support import OCT, assert_rows_equal, collect_sorted_rows


def test_csv_round_trip_preserves_arbitrary_text(spark, target):
    texts = [
        "".join(chars)
        for n in (1, 2, 3, 4)
        for chars in product('\\",\n\r é', repeat=n)
    ]
    timestamps = (OCT, datetime(2024, 3, 10, 2, 30))
    rows = [
        (text, timestamps[n % 2], text)
        for n, text in enumerate([*texts, "NULL", "007"])
    ]
    schema = "first string, load_ts timestamp_ntz, last string"
    write_csv(create_local_relation(spark, rows, schema), target)
    assert_rows_equal(read_csv(spark, target, schema), rows)


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text('"b","a"\n"1","2"\n')
    with pytest.raises(Exception, match="swapped.csv"):
        read_csv(spark, str(tmp_path), "a string, b string").collect()


def test_land_sources_rejects_path_traversal_in_table_name(spark, target):
    source_system = SimpleNamespace(name="products", tables=lambda spark: [".."])
    with pytest.raises(ValueError, match="landing folder"):
        land_sources(spark, [source_system], target)


def test_convert_landing_maps_source_table_names(spark, inputs, target):
    cards_df = BASE_CARD.read(spark, inputs(base_card=[{"card_id": "a"}]))
    write_csv(
        cards_df.toDF(*map(str.upper, cards_df.columns)),
        f"{target}/landing/products/Cards",
    )
    name_mapping = SourceNames(tables={"base_card": "Cards"})
    row_counts = convert_landing(
        spark, f"{target}/landing", f"{target}/raw", names=name_mapping
    )
    assert row_counts == {"base_card": 1}


def test_csv_input_applies_schema_by_header_name(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("WEIGHT,note,CODE\n0.5,x,007\n,y,008\n")
    df = read_input(
        spark, str(tmp_path), "codes", {"code": "string", "weight": "double"}
    )
    assert_rows_equal(df, [("007", 0.5), ("008", None)])
    assert find_available_tables(spark, str(tmp_path), ["codes", "other"]) == ["codes"]


def test_raw_view_can_be_queried_by_name(spark, inputs):
    raw_card(spark, inputs(base_card=[{"card_id": "a"}]))
    assert collect_sorted_rows(
        spark.sql("SELECT card_id, record_source FROM raw_card")
    ) == [("a", "PRODUCTS")]


def test_append_table_reads_only_committed_batches(spark, tmp_path, stop_before_commit):
    table = AppendTable(spark, str(tmp_path / "with space"), "id bigint")
    assert collect_sorted_rows(table.read()) == []
    table.write("1", spark.range(2))
    stop_before_commit(1)
    with pytest.raises(InterruptedError):
        table.write("2", spark.range(2, 9))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]

    table.write("2", spark.range(2, 3))
    table.write("2", spark.range(50, 60))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]
    table.replace(spark.range(7, 8))
    assert collect_sorted_rows(table.read()) == [(7,)]


def test_change_table_stores_only_changes_and_compacts_them(spark, target):
    def make_df(start, end, note):
        return spark.range(start, end).selectExpr("id", f"'{note}' AS note")

    table = ChangeTable(
        spark, target, "id bigint, note string", ["id"], F.expr("string(id % 2)")
    )
    table.upsert("1", make_df(0, 4, "old"))
    table.upsert("2", make_df(3, 5, "new"), instead_of=make_df(2, 4, "old"))
    assert table.read_batches(["2"]).count() == 3
    for _ in range(2):
        assert collect_sorted_rows(table.read()) == [
            (0, "old"),
            (1, "old"),
            (3, "new"),
            (4, "new"),
        ]
        assert collect_sorted_rows(table.read(["0"]), "id") == [(0,), (4,)]
        table.compact()
    assert len(table.batches()) == 1 and table.history() == {"1", "2"}
    table.upsert("2", make_df(0, 9, "replayed"))
    table.upsert("3", make_df(1, 3, "back"))
    assert collect_sorted_rows(table.read(), "note") == [
        ("back",),
        ("back",),
        ("new",),
        ("new",),
        ("old",),
    ]


def test_compaction_deletes_only_batches_written_by_current_run(
    spark, target, monkeypatch
):
    table = AppendTable(spark, target, "id bigint")
    table.write("earlier", spark.range(3))
    monkeypatch.setattr(files, "_made_here", set())
    table.write("own", spark.range(3))
    table.compact()
    assert table.read().count() == 6 and not Path(target, "batch=own").exists()
    assert table.superseded_folders() == [f"{target}/batch=earlier"]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert new_scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "x")
