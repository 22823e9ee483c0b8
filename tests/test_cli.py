"""Tests for running each pipeline stage through the CLI."""

import pytest

from strongroom.cli import main
from strongroom.plans.warehouse import StoredWarehouse
from tests.support import APR, collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, configure, monkeypatch):
    def build_session(settings):
        configure(settings)
        return spark

    monkeypatch.setattr("strongroom.cli.build_session", build_session)


def test_pipeline_builds_queryable_mart_from_sources(
    spark, inputs, tmp_path, target, capsys
):
    source_dir = inputs(
        base_customer=[{"customer_number": "c1"}],
        base_card=[
            {"card_id": "k1", "customer_number": "c1", "status": "lost", "load_ts": APR}
        ],
    )
    landing_args = ["--landing", str(tmp_path / "landing")]
    target_args = ["--target", target]

    assert main(["land", "--source", source_dir, *landing_args]) == 0
    assert main(["raw", *landing_args, *target_args]) == 0
    assert main(["test", *target_args, "--layer", "source"]) == 0
    for stage in ("vault", "mart", "merge"):
        assert main([stage, *target_args]) == 0
    assert main(["test", *target_args, "--layer", "mart"]) == 1
    assert main(["stream", "logins", *landing_args, *target_args]) == 0

    capsys.readouterr()
    main(
        [
            "sql",
            *target_args,
            "SELECT concat(customer_id, ' has ', status) FROM fact_card_snapshot",
        ]
    )
    assert "c1 has LOST" in capsys.readouterr().out
    main(
        [
            "sql",
            *target_args,
            "SELECT concat('version ', version_no) FROM dim_customer_merge",
        ]
    )
    assert "version 1" in capsys.readouterr().out
    main(["run", "report_card_mix", "--source", target])
    assert "|c1 " in capsys.readouterr().out


def test_named_job_writes_output(spark, inputs, target, capsys):
    main(["list"])
    assert "dim_customer" in capsys.readouterr().out
    source_dir = inputs(
        base_customer=[{"customer_number": "c", "date_of_birth": "19901231"}]
    )
    main(
        [
            "run",
            "dim_customer",
            "--source",
            source_dir,
            "--as-of",
            "2030-01-01",
            "--output",
            target,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(target), "customer_id", "age") == [
        ("c", 40)
    ]


def test_land_passes_jdbc_partitioning_options(monkeypatch, target):
    landed_systems = []
    monkeypatch.setattr(
        "strongroom.cli.land_sources", lambda *args: landed_systems.extend(args[1])
    )
    # The JDBC URL is a placeholder; the test opens no connection.
    database_args = [
        "--database",
        "products=jdbc:made-up:bank",
        "--split-by",
        "cards=id",
    ]
    main(["land", *database_args, "--connections", "4", "--landing", target])
    (system,) = landed_systems
    assert (system.split_columns, system.connections) == ({"cards": "id"}, 4)


def test_load_export_compact_and_withdraw_commands(
    spark, tmp_path, target, monkeypatch
):
    events_dir = tmp_path / "landing/onlinebanking/Events"
    events_dir.mkdir(parents=True)
    header = "ID,customer_number,activity_name,activity_timestamp"
    (events_dir / "a.csv").write_text(f"{header}\ne,c,LOGIN,\n")
    mapping_args = [
        "--landed-as",
        "base_activity=Events",
        "--headed",
        "base_activity.event_id=ID",
    ]
    load_args = ["--load-ts", "2024-01-01"]
    target_args = ["--target", target]

    assert (
        main(
            [
                "load",
                "--landing",
                str(tmp_path / "landing"),
                *target_args,
                *load_args,
                *mapping_args,
            ]
        )
        == 0
    )
    assert StoredWarehouse(spark, target)["hub_activity"].count() == 1
    monkeypatch.setenv("STRONGROOM_EXPORT_KEY", "made up for the test")
    assert main(["export", *target_args, "--to", str(tmp_path / "export")]) == 0
    assert (
        main(["compact", *target_args])
        == main(["withdraw", *target_args, *load_args])
        == 0
    )
    assert StoredWarehouse(spark, target)["hub_activity"].count() == 0
