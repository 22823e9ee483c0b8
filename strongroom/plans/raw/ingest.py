"""Copy source tables to CSV in the landing zone and convert them to raw Parquet."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from strongroom.concurrency import map_concurrently
from strongroom.functions.literals import sql_literal
from strongroom.operators.combine import union_tables
from strongroom.operators.profiling import text_sizes
from strongroom.plans.raw.views import clean_text
from strongroom.sources.batch_tables import AppendTable, format_load_batch_name
from strongroom.sources.catalog import EXTRACTS, Extract
from strongroom.sources.csv_folders import (
    READ_OPTIONS,
    group_files_by_header,
    read_csv,
    write_csv,
)
from strongroom.sources.inputs import MissingColumnsError, create_local_relation
from strongroom.sources.systems import SourceSystem

log = logging.getLogger(__name__)


class LandedTable(NamedTuple):
    """A table that was copied to the landing zone."""

    system: str
    name: str
    path: str
    schema: StructType


def _safe_folder_name(name: str) -> str:
    """Validate a folder name taken from a source catalogue, to prevent path traversal."""
    if name in ("", ".", "..") or "/" in name or "\\" in name:
        raise ValueError(f"{name!r} cannot name a landing folder")
    return name


def land_sources(
    spark: SparkSession, systems: Iterable[SourceSystem], landing_zone: str
) -> list[LandedTable]:
    """Copy every table of each system, unchanged, to ``<landing_zone>/<system>/<table>``."""

    def land_table(source_table: tuple[SourceSystem, str]) -> LandedTable:
        system, table = source_table
        path = f"{landing_zone}/{_safe_folder_name(system.name)}/{_safe_folder_name(table)}"
        df = system.read(spark, table)
        write_csv(df, path)
        log.info("landed %s.%s in %s", system.name, table, path)
        return LandedTable(system.name, table, path, df.schema)

    source_tables = [
        (system, table) for system in systems for table in system.tables(spark)
    ]
    if not source_tables:
        raise FileNotFoundError("the source systems hold no tables")
    return map_concurrently(spark, land_table, source_tables)


def profile_landed_tables(
    spark: SparkSession, landed_tables: Iterable[LandedTable]
) -> DataFrame:
    """Count rows, empty values and characters per string column in the landed files."""

    def profile_table(table: LandedTable) -> DataFrame:
        string_columns = [
            field.name
            for field in table.schema
            if isinstance(field.dataType, StringType)
        ]
        return text_sizes(
            read_csv(spark, table.path, table.schema), string_columns
        ).select(
            F.lit(table.system).alias("source_system"),
            F.lit(table.name).alias("table_name"),
            "*",
        )

    return union_tables(map(profile_table, landed_tables))


@dataclass(frozen=True)
class SourceNames:
    """Mapping from warehouse table and column names to their source system names.

    For example ``tables={"base_card": "Cards"}`` and
    ``columns={"base_deposit.snapshot_month": "MONTH"}``.
    """

    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)

    def folder(self, landing_zone: str, extract: Extract) -> str:
        """Return the landing folder path for an extract."""
        return f"{landing_zone}/{extract.system}/{self.tables.get(extract.name, extract.name)}"

    def heading(self, extract: Extract, column: str) -> str:
        """Return the lowercase CSV header name for a column."""
        return self.columns.get(f"{extract.name}.{column}", column).lower()


def get_raw_table(spark: SparkSession, raw_zone: str, extract: Extract) -> AppendTable:
    """Return the raw table that stores an extract as strings, partitioned by load date."""
    load_date = F.expr("string(date(load_ts))")
    return AppendTable(spark, extract.folder(raw_zone), extract.schema, load_date)


def read_landing(
    spark: SparkSession, landing_zone: str, load_ts: datetime | None, names: SourceNames
) -> dict[str, DataFrame]:
    """Read and clean each extract's landing files, logging a warning for extracts with none.

    Columns are matched by header name, regardless of case or position, and extra columns are
    ignored. If given, ``load_ts`` is set on every row; otherwise the files must include it.
    A file with missing columns is rejected before its data is read.
    """

    def read_files(
        extract: Extract, header: tuple[str, ...], files: list[str]
    ) -> DataFrame:
        if not header:
            return create_local_relation(spark, [], extract.schema)
        required_columns = extract.columns if load_ts else [*extract.columns, "load_ts"]
        source_names = {
            column: names.heading(extract, column) for column in required_columns
        }
        if missing := [name for name in source_names.values() if name not in header]:
            raise MissingColumnsError(
                f"{files[0]} lacks the columns {', '.join(missing)}"
            )
        fields = [f"ignored_{index} string" for index in range(len(header))]
        for column, source_name in source_names.items():
            data_type = "timestamp_ntz" if column == "load_ts" else "string"
            fields[header.index(source_name)] = f"{column} {data_type}"
        df = spark.read.options(**READ_OPTIONS).csv(
            files, ", ".join(fields), enforceSchema=True
        )
        load_ts_expr = f"{sql_literal(load_ts)} AS load_ts" if load_ts else "load_ts"
        return df.selectExpr(*extract.columns, load_ts_expr)

    def read_extract(extract: Extract) -> DataFrame | None:
        folder = names.folder(landing_zone, extract)
        if groups := group_files_by_header(spark, folder):
            return clean_text(
                union_tables(read_files(extract, *g) for g in groups.items()), extract
            )
        log.warning("skipped %s: no .csv files in %s", extract.name, folder)
        return None

    tables = zip(EXTRACTS, map_concurrently(spark, read_extract, EXTRACTS.values()))
    return {table: df for table, df in tables if df is not None}


def convert_landing(
    spark: SparkSession,
    landing_zone: str,
    raw_zone: str,
    load_ts: datetime | None = None,
    names: SourceNames = SourceNames(),
) -> dict[str, int]:
    """Overwrite each raw table that has landing files, and return the row counts written."""
    landed_dfs = read_landing(spark, landing_zone, load_ts, names)

    def convert_table(table: str) -> int:
        observation = Observation()
        df = landed_dfs[table].observe(observation, F.expr("count(*) AS row_count"))
        get_raw_table(spark, raw_zone, EXTRACTS[table]).replace(df)
        log.info("wrote %d rows to raw table %s", observation.get["row_count"], table)
        return observation.get["row_count"]

    return dict(zip(landed_dfs, map_concurrently(spark, convert_table, landed_dfs)))


def append_delivery(
    spark: SparkSession,
    landing_zone: str,
    raw_zone: str,
    load_ts: datetime,
    names: SourceNames = SourceNames(),
) -> None:
    """Append the landing files to the raw tables as one load, creating any missing tables.

    Tables that already contain this load or a later one are skipped.
    """
    landed_dfs = read_landing(spark, landing_zone, load_ts, names)

    def append_extract(extract: Extract) -> None:
        raw_table = get_raw_table(spark, raw_zone, extract)
        if extract.name not in landed_dfs:
            raw_table.create()
        elif load_ts > (latest_load_ts := raw_table.newest_load()):
            raw_table.write(format_load_batch_name(load_ts), landed_dfs[extract.name])
        else:
            log.warning(
                "skipped %s: it holds the loads up to %s", extract.name, latest_load_ts
            )

    map_concurrently(spark, append_extract, EXTRACTS.values())
