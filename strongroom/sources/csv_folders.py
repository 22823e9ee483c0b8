"""The CSV dialect of landing folders and exports, in which any text survives unchanged."""

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strongroom.concurrency import map_concurrently
from strongroom.sources.files import Folder, literal_path

_DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    **_DIALECT,
    "quoteAll": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Multiline CSV files are not splittable, so cap file size to limit the input per read task.
    "maxRecordsPerFile": "1000000",
}
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": "true",
    "pathGlobFilter": "*.csv",
    # Fail on mismatched headers or malformed records rather than load misaligned values.
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

_HEADER_BYTES = 1 << 16


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files, overwriting any previous export."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all ``.csv`` files in a folder with an explicit schema. Empty strings become null."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def has_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the folder exists and contains a ``.csv`` file."""
    return Folder(spark, path).has_match("*.csv")


def group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group a folder's ``.csv`` files by lowercased header. Empty files have the key ``()``."""
    folder = Folder(spark, path)

    def read_header(name: str) -> tuple[str, ...]:
        prefix = folder.read_start(name, _HEADER_BYTES).decode("utf-8-sig", "replace")
        records = filter(
            None, csv.reader(io.StringIO(prefix, newline=""), escapechar="\\")
        )
        return tuple(column.strip().lower() for column in next(records, ()))

    file_names = folder.glob("*.csv")
    files_by_header = {}
    for name, columns in zip(
        file_names, map_concurrently(spark, read_header, file_names)
    ):
        files_by_header.setdefault(columns, []).append(
            literal_path(f"{folder.path}/{name}")
        )
    return files_by_header
