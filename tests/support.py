"""Helpers for building small test inputs and comparing results with SQL."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from strongroom.session import build_session
from strongroom.sources.catalog import EXTRACTS

JAN = datetime(2024, 1, 1, 1, 30)
APR = datetime(2024, 4, 1, 2, 5, 41, 250000)
JUL = datetime(2024, 7, 1, 1, 47, 9, 31250)
OCT = datetime(2024, 10, 1, 3, 12, 55, 700001)

_COUNT = pa.int32()
_AVERAGE = pa.decimal128(18, 4)
_TEXT = pa.string()
_CUSTOMER_MONTH = {"customer_number": pa.int64(), "snapshot_month": pa.date32()}

INPUT_COLUMNS = {
    **{
        name: {**dict.fromkeys(extract.columns, _TEXT), "load_ts": pa.timestamp("us")}
        for name, extract in EXTRACTS.items()
    },
    "monthly_deposit": {
        **_CUSTOMER_MONTH,
        "count_ca_acct": _COUNT,
        "avg_ca_balance": _AVERAGE,
        "count_td_acct": _COUNT,
        "avg_td_balance": _AVERAGE,
    },
    "monthly_card": {
        **_CUSTOMER_MONTH,
        "count_creditcard": _COUNT,
        "count_debitcard": _COUNT,
    },
    "monthly_lending": {
        **_CUSTOMER_MONTH,
        "count_of_loan": _COUNT,
        "avg_loan_amount": _AVERAGE,
    },
    "hourly_activity": {
        "customer_number": pa.int64(),
        "activity_date": pa.date32(),
        "activity_hour": _COUNT,
        "activity_name": _TEXT,
        "activity_no": _COUNT,
    },
    "hourly_transaction": {
        "customer_number": pa.int64(),
        "trans_date": pa.date32(),
        "trans_hour": _COUNT,
        "trans_lv1": _TEXT,
        "trans_lv2": _TEXT,
        "trans_amount": pa.decimal128(18, 2),
        "trans_no": _COUNT,
    },
    "code_lists": {
        "list_name": _TEXT,
        "entry_code": _TEXT,
        "entry_name": _TEXT,
        "probability": pa.float64(),
    },
}


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a local session in a time zone with DST to expose time zone dependencies."""
    spark = build_session(
        {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(checkpoint_dir),
            # Skip checksum files, which only add overhead to thousands of tiny jobs.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows of an input table as one Parquet file; omitted data columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    rows = [{"load_ts": JAN, **row} for row in rows]
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(INPUT_COLUMNS[table])), path)


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a source directory; omitted tables are empty."""
    for table in INPUT_COLUMNS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def database(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each input table in ``source_dir``."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def _row_sort_key(row: tuple) -> tuple[str, list[float]]:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, optionally selecting SQL expressions first."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame)
            else sorted(rows, key=_row_sort_key)
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, source_dir: str, query: str) -> None:
    """Assert that a DataFrame's schema and rows match the result of a DuckDB query."""
    expected = database(source_dir).sql(query)
    assert df.columns == expected.columns
    duckdb_to_spark = {
        "VARCHAR": "string",
        "INTEGER": "int",
        "TIMESTAMP": "timestamp_ntz",
    }
    types = [
        duckdb_to_spark.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert [dtype for _, dtype in df.dtypes] == types, f"{df.dtypes} != {types}"
    assert_rows_equal(df, expected.fetchall())


def assert_count_close(count: float, expected: float) -> None:
    """Assert that a random count is within four standard deviations of its expected value."""
    assert abs(count - expected) <= 4 * math.sqrt(
        expected
    ), f"{count} is far from {expected}"


def get_parquet_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``folder``."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def sum_plan_metric(
    df: DataFrame, node_name: str = "Exchange", metric: str = "shuffleBytesWritten"
) -> int:
    """Execute a DataFrame and sum a metric over the plan nodes named ``node_name``.

    Defaults to shuffle bytes written. Work done to build cached inputs is excluded.
    """

    def sum_subtree(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = node.metrics().apply(metric).value() if name == node_name else 0
        return node_value + sum(
            sum_subtree(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())
