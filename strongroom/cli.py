"""The command line: one command per stage of the warehouse, and ``run`` for any named job."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.concurrency import map_concurrently
from strongroom.plans.base import AS_OF_SETTING, reporting_date
from strongroom.plans.mart import queries as mart_queries
from strongroom.plans.mart.incremental import MAINTAINED_TABLES
from strongroom.plans.mart.masking import export_masked, token_totals
from strongroom.plans.mart.rebuild import rebuild_mart
from strongroom.plans.models import queries as model_queries
from strongroom.plans.prepare import queries as prepare_queries
from strongroom.plans.quality import queries as quality_queries
from strongroom.plans.quality.declared import get_declared_rules
from strongroom.plans.quality.reporting import last_results, run_and_report
from strongroom.plans.quality.rules import passed, summarise_results
from strongroom.plans.raw import queries as raw_queries
from strongroom.plans.raw.ingest import SourceNames, convert_landing, land_sources
from strongroom.plans.reports import queries as report_queries
from strongroom.plans.runs import queries as run_queries
from strongroom.plans.runs.deliveries import control_totals, load_delivery
from strongroom.plans.runs.refresh import full_refresh
from strongroom.plans.vault import queries as vault_queries
from strongroom.plans.vault.entities import ACTIVITY
from strongroom.plans.vault.loading import build_load_report, load_vault
from strongroom.plans.vault.upkeep import compact_vault, withdraw_load
from strongroom.plans.warehouse import MART_TABLES, StoredWarehouse
from strongroom.session import build_session
from strongroom.sources.batch_tables import TARGET_FILE_BYTES
from strongroom.sources.catalog import BASE_ACTIVITY, BASE_TRANSACTION
from strongroom.sources.systems import DatabaseSystem, systems_in_folder
from strongroom.streaming import queries as stream_queries
from strongroom.streaming.feeds import read_landing_stream
from strongroom.streaming.hourly import HourlyVolumes
from strongroom.streaming.ingest import RawIngest, VaultIngest
from strongroom.streaming.logins import LoginMatch, union_logins_and_transactions
from strongroom.streaming.sessions import ActivitySessions

_JOB_MODULES = (
    raw_queries,
    vault_queries,
    mart_queries,
    run_queries,
    quality_queries,
    report_queries,
    prepare_queries,
    model_queries,
    stream_queries,
)
_MAX_DISPLAY_ROWS = 200
_EXPORT_KEY_ENV_VAR = "STRONGROOM_EXPORT_KEY"


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The ready-to-run jobs by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _create_session(args: Namespace) -> SparkSession:
    return build_session({AS_OF_SETTING: args.as_of.isoformat()} if args.as_of else {})


def _open_warehouse(args: Namespace) -> StoredWarehouse:
    return StoredWarehouse(_create_session(args), args.target)


def _get_source_names(args: Namespace) -> SourceNames:
    return SourceNames(dict(args.landed_as), dict(args.headed))


def _write_or_show(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _get_exit_code(results: DataFrame) -> int:
    _write_or_show(summarise_results(results).orderBy("layer", "test_kind", "severity"))
    return 0 if passed(results) else 1


def _list(args: Namespace) -> None:
    """list the named jobs"""
    for name, job in get_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: Namespace) -> None:
    """run a named job on a folder of input tables"""
    job = get_jobs()[args.job]
    if args.target and "target" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.job} stores no tables; use --output to keep its result"
        )
    options = {"target": args.target} if args.target else {}
    _write_or_show(job(_create_session(args), args.source, **options), args.output)


def _land(args: Namespace) -> None:
    """copy the tables of source systems to landing CSV folders"""
    systems = systems_in_folder(args.source) if args.source else []
    systems += [
        DatabaseSystem(
            name, {"url": url}, args.schema, dict(args.split_by), args.connections
        )
        for name, url in args.database
    ]
    land_sources(_create_session(args), systems, args.landing)


def _raw(args: Namespace) -> None:
    """convert landing CSV folders to the raw layer"""
    warehouse = _open_warehouse(args)
    spark = warehouse.spark
    names = _get_source_names(args)
    if not convert_landing(
        spark, args.landing, warehouse.raw_zone, args.load_ts, names
    ):
        raise SystemExit(f"{args.landing} holds no landing files")


def _vault(args: Namespace) -> None:
    """append the raw layer's new loads to the vault"""
    warehouse = _open_warehouse(args)
    load_vault(warehouse, warehouse, args.full_refresh)
    _write_or_show(
        build_load_report(warehouse, warehouse).orderBy("table_name", "load_ts")
    )


def _load(args: Namespace) -> None:
    """add one delivery of landing files to the raw layer and the vault, and rebuild the mart"""
    spark = _create_session(args)
    as_of = reporting_date(spark)
    names = _get_source_names(args)
    warehouse = load_delivery(
        spark, args.landing, args.target, args.load_ts, as_of, names
    )
    _write_or_show(control_totals(warehouse).orderBy("layer", "table_name"))


def _compact(args: Namespace) -> None:
    """merge the small files of the vault and of the maintained mart tables"""
    warehouse = _open_warehouse(args)
    file_bytes = args.file_mb << 20
    for maintained in MAINTAINED_TABLES:
        maintained(warehouse.spark, warehouse.root).stored.compact(file_bytes)
    _write_or_show(compact_vault(warehouse, file_bytes))


def _withdraw(args: Namespace) -> None:
    """take a faulty delivery out of the vault, as if it had never come"""
    warehouse = _open_warehouse(args)
    _write_or_show(withdraw_load(warehouse, warehouse, args.load_ts))


def _export(args: Namespace) -> None:
    """copy the mart with identifiers masked under the key in STRONGROOM_EXPORT_KEY"""
    if not (key := os.environ.get(_EXPORT_KEY_ENV_VAR)):
        raise SystemExit(f"set {_EXPORT_KEY_ENV_VAR} to the masking key")
    _write_or_show(
        token_totals(export_masked(_open_warehouse(args), args.to, key.encode()))
    )


def _mart(args: Namespace) -> None:
    """rebuild mart tables from the vault"""
    rebuild_mart(_open_warehouse(args), args.table or MART_TABLES)


def _merge(args: Namespace) -> None:
    """apply the vault's new loads to the mart tables that are maintained without a rebuild"""
    warehouse = _open_warehouse(args)
    rebuild_mart(warehouse, ["dim_customer"])
    map_concurrently(
        warehouse.spark,
        lambda table: table(warehouse.spark, warehouse.root).catch_up(warehouse),
        MAINTAINED_TABLES,
    )


def _test(args: Namespace) -> int:
    """run the data tests; errors give exit status 1, warnings do not"""
    return _get_exit_code(
        run_and_report(_open_warehouse(args), get_declared_rules(args.layer))
    )


def _refresh(args: Namespace) -> int:
    """rebuild and test every layer from the landing files, or resume a stopped run"""
    spark = _create_session(args)
    as_of = reporting_date(spark)
    names = _get_source_names(args)
    warehouse = full_refresh(
        spark, args.landing, args.target, args.load_ts, as_of, names
    )
    return _get_exit_code(last_results(warehouse))


def _sql(args: Namespace) -> None:
    """run a SQL query on the stored tables and raw views"""
    warehouse = _open_warehouse(args)
    for table in warehouse.tables():
        rows = (
            warehouse.with_months(table) if table in MART_TABLES else warehouse[table]
        )
        rows.createOrReplaceTempView(table)
    for kind in MAINTAINED_TABLES:
        maintained = kind(warehouse.spark, warehouse.root)
        if maintained.stored.batches():
            maintained.table(warehouse).createOrReplaceTempView(maintained.name)
    _write_or_show(warehouse.spark.sql(args.query), args.output)


def _stream(args: Namespace) -> None:
    """follow landing folders with a streaming job"""
    spark, root = _create_session(args), args.target

    def transactions() -> DataFrame:
        return read_landing_stream(spark, args.landing, BASE_TRANSACTION)

    def events() -> DataFrame:
        return read_landing_stream(spark, args.landing, BASE_ACTIVITY)

    match args.job:
        case "raw":
            job = RawIngest(spark, root, BASE_TRANSACTION)
            stream = transactions()
        case "vault":
            job = VaultIngest(spark, root, ACTIVITY)
            stream = events()
        case "hourly":
            job = HourlyVolumes(spark, root, args.period)
            stream = transactions()
        case "sessions":
            job = ActivitySessions(spark, root, args.period)
            stream = events()
        case _:
            job = LoginMatch(spark, root, args.period)
            stream = union_logins_and_transactions(transactions(), events())
    job.start(stream, args.every).awaitTermination()
    _write_or_show(job.result(), args.output)


def _name_and_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="strongroom", description="A retail bank's warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Callable[[Namespace], int | None], *shared: ArgumentParser):
        name = handler.__name__.lstrip("_")
        text = handler.__doc__
        subparser = commands.add_parser(
            name, help=text, description=text, parents=shared
        )
        subparser.add_argument(
            "--as-of", type=date.fromisoformat, help="the reporting date"
        )
        subparser.set_defaults(handler=handler)
        return subparser

    target, landing, output = (ArgumentParser(add_help=False) for _ in range(3))
    target.add_argument("--target", required=True, help="root folder of the warehouse")
    landing.add_argument(
        "--landing", required=True, help="root folder of the landing zone"
    )
    output.add_argument(
        "--output", help="new folder for the whole result; else rows are shown"
    )
    pairs = {"type": _name_and_value, "action": "append", "default": []}
    names = ArgumentParser(add_help=False)
    load = ArgumentParser(add_help=False)
    names.add_argument("--landed-as", metavar="TABLE=NAME", **pairs)
    names.add_argument("--headed", metavar="TABLE.COLUMN=HEADING", **pairs)
    load.add_argument("--load-ts", type=datetime.fromisoformat, required=True)

    command(_list)

    run = command(_run, output)
    run.add_argument(
        "job", choices=get_jobs(), metavar="job", help="a name that 'list' shows"
    )
    run.add_argument("--source", required=True, help="folder of <table>.parquet inputs")
    run.add_argument("--target", help="where the job stores its tables")

    land = command(_land, landing)
    land.add_argument("--source", help="folder that holds the six extracts as Parquet")
    land.add_argument("--database", metavar="SYSTEM=JDBC_URL", **pairs)
    land.add_argument(
        "--schema", default=DatabaseSystem.schema, help="schema in the databases"
    )
    land.add_argument(
        "--split-by", metavar="TABLE=COLUMN", help="read in ranges of it", **pairs
    )
    land.add_argument("--connections", type=int, default=DatabaseSystem.connections)

    raw = command(_raw, landing, target, names)
    raw.add_argument(
        "--load-ts", type=datetime.fromisoformat, help="for files without load_ts"
    )
    command(_load, landing, target, load, names)
    command(_refresh, landing, target, load, names)
    command(_withdraw, target, load)
    command(_compact, target).add_argument(
        "--file-mb", type=int, default=TARGET_FILE_BYTES >> 20
    )
    command(_export, target).add_argument(
        "--to", required=True, help="folder of the export"
    )
    command(_vault, target).add_argument("--full-refresh", action="store_true")
    command(_mart, target).add_argument("--table", action="append", choices=MART_TABLES)
    command(_merge, target)
    command(_test, target).add_argument(
        "--layer", choices=("source", "curated", "mart")
    )
    command(_sql, target, output).add_argument("query")

    stream = command(_stream, landing, target, output)
    stream.add_argument("job", choices=("raw", "vault", "hourly", "sessions", "logins"))
    stream.add_argument(
        "--every", help="an interval such as '1 minute'; else stop when caught up"
    )
    stream.add_argument("--period", choices=("month", "day"), default="day")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("strongroom").setLevel(logging.INFO)
    return args.handler(args) or 0
