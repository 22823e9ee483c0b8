"""Load input tables from Parquet files, CSV files or in-memory rows."""

import logging
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strongroom.sources.csv_folders import READ_OPTIONS
from strongroom.sources.files import Folder

log = logging.getLogger(__name__)

# Maps column names to SQL types, in schema order.
Columns = Mapping[str, str]


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


def to_ddl_schema(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def read_input(
    spark: SparkSession, folder: str, table: str, columns: Columns
) -> DataFrame:
    """Read and cast ``columns`` from ``<table>.parquet`` or ``<table>.csv`` (a file or folder).

    Raises ``MissingColumnsError`` listing all required columns that the input lacks.
    """
    source = Folder(spark, folder)
    if source.has(f"{table}.csv") and not source.has(f"{table}.parquet"):
        df = spark.read.options(**READ_OPTIONS).csv(f"{folder}/{table}.csv")
    else:
        df = spark.read.parquet(f"{folder}/{table}.parquet")
    input_columns = {name.lower() for name in df.columns}
    if missing := [name for name in columns if name not in input_columns]:
        raise MissingColumnsError(
            f"{table} lacks the required columns {', '.join(missing)}"
        )
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items())
    )


def find_available_tables(
    spark: SparkSession, folder: str, tables: Iterable[str]
) -> list[str]:
    """Return the ``tables`` found in the folder. Warn about missing ones; raise if none exist."""
    source = Folder(spark, folder)
    available = []
    for table in tables:
        if source.has_match(f"{table}.{{parquet,csv}}"):
            available.append(table)
        else:
            log.warning("skipped %s: not found in %s", table, folder)
    if not available:
        raise FileNotFoundError(f"{folder} holds none of the input tables")
    return available


def create_local_relation(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, which has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
