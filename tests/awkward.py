"""Synthetic, deliberately malformed rows that are added to the sample tables.

The key space is small, so duplicates, corrections, key collisions and joint holders are common.
"""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import APR, INPUT_COLUMNS, JAN, JUL, OCT, sample_dir, write_inputs

LOAD_TIMESTAMPS = (JAN, datetime(2024, 3, 10, 2, 30), APR, JUL, OCT)
MISSING_VALUES = (None, "", "NULL", "#N/A N/A", " NULL ", "  ", "\u3000\t")
NAMES = ('a "b", c\\', "two\nlines", '\\"', "é😀" * 150, "\u2003padded\u00a0", "#first")
CUSTOMERS = ("c1", "C1", "c2", " c2", "c3", "c4", "c5", "c6", "0007", "x" * 60)
TIMES = (
    "2024-03-10 02:30:00",
    "2024-03-10T02:00:00.0000009",
    "2024-03-10 02:59:59.999",
    "2024-03-31 23:45:00",
    "2024-04-01 00:14:59.999999",
    "2024-04-01 00:15:00",
    "2024-04-01",
    "2024-04-01 02:05:41.25",
    "2024-11-03 01:30:00",
    "2024-02-29",
    "2025-01-01",
    "2025-01-02",
    "2014-12-31",
    "2020-01-31",
    "1582-10-10",
    "0001-01-01",
    "9999-12-31 23:59:59.9999999",
    "2023-02-29",
    "0000-01-01",
    "2024-3-1",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00",
    "2024-03-01 10:00:00Z",
    "2024-03-01 10:00:00.12345678",
    "٢٠٢٤-٠٣-٠١",
)
AMOUNTS = (
    "10",
    "10.00",
    "+10.004",
    "0.005",
    "-0.005",
    "-0.004",
    "0",
    "-3",
    ".5",
    "7.",
    "250000.75",
    "9999999999999999.99",
    "9999999999999999.995",
    "1E7",
    "1,000",
    "-",
    "１２",
)
BIRTH_DATES = (
    "1990-05-04 00:00:00",
    "19900504",
    "05/04/1990",
    "05-04-1990",
    "13-04-1990",
    "13/04/1990",
    "1990-05-04",
    "1990-05-04 junk",
    "00000101",
    "not told",
    "1x-04-1990",
    "02-30-1990",
    "+1990504",
)
COUNTS = (0, 1, 1, 2, 3, 5, 40, -2, None)
AVERAGES = (*map(Decimal, ("100.005", "-0.0149", "99999999999999.9999", "0")), None)

VALUES_BY_COLUMN = {
    "customer_number": CUSTOMERS,
    "legal_id": ("000000000001", "000000000002", "id3", "ID3", *MISSING_VALUES),
    "client_sex": ("M", "male", "MALE", "1", "F", "2", "x"),
    "date_of_birth": BIRTH_DATES,
    "account_type": (
        "CURRENT",
        "TERM_DEPOSIT",
        "current",
        "t" * 255 + "a",
        "t" * 254 + "b",
    ),
    "card_type": ("CREDIT", "DEBIT", "credit"),
    "status": ("ACTIVE", "active", "Blocked", "EXPIRED", "lost"),
    "loan_type": ("AUTO", "MORTGAGE", "auto"),
    "branch_code": ("0001", "1", "online", "ONLINE"),
    "activity_name": (
        "LOGIN",
        "LOGIN",
        "login",
        "TRANSFER_INTERNAL_ACCOUNT",
        "n" * 120,
    ),
    "trans_lv1": ("Payment", "TRANSFER", "withdrawal"),
    "trans_lv2": ("transfer_x", "Payment", "DEPOSIT", "Outside_Bank"),
    "currency": ("VND", "USD", "usd", "GBP", "JPY"),
    "fin_inst_id": tuple(f"{prefix}{n}" for prefix in ("fi", "FI") for n in range(3)),
}


def _get_candidate_values(column: str) -> tuple:
    if column in VALUES_BY_COLUMN:
        return VALUES_BY_COLUMN[column]
    if column.endswith("_id"):
        return (*(f"k{n}" for n in range(25)), "K1", "K2", "\tk3")
    if column.endswith(("_date", "_month", "_timestamp")):
        return TIMES
    return AMOUNTS if column.endswith(("balance", "_amount")) else NAMES


def _generate_extract_rows(rng: random.Random, table: str) -> list[dict]:
    def sample_value(column: str) -> str | None:
        return rng.choice(
            MISSING_VALUES if rng.random() < 0.1 else _get_candidate_values(column)
        )

    key_column, *value_columns, _ = INPUT_COLUMNS[table]
    rows = []
    for _ in range(70):
        row = {
            key_column: sample_value(key_column) or "NULL",
            **{column: sample_value(column) for column in value_columns},
        }
        for _ in range(rng.choice((1, 1, 2, 4))):
            changed_columns = rng.sample(value_columns, rng.choice((0, 0, 1)))
            rows.append(
                {
                    **row,
                    **{c: sample_value(c) for c in changed_columns},
                    "load_ts": rng.choice(LOAD_TIMESTAMPS),
                }
            )
    return rows


def _generate_monthly_rows(rng: random.Random, table: str) -> list[dict]:
    month_ends = (
        date(2020, 1, 31),
        date(2020, 2, 29),
        date(2020, 4, 30),
        date(2020, 12, 31),
    )
    metric_columns = list(INPUT_COLUMNS[table])[2:]
    rows = []
    for customer in range(1, 9):
        for month in month_ends:
            row = {
                c: rng.choice(COUNTS if c.startswith("count") else AVERAGES)
                for c in metric_columns
            }
            row |= {"customer_number": customer, "snapshot_month": month}
            rows += [row] * rng.randint(0, 2)
    return rows


def _generate_hourly_rows(rng: random.Random, table: str) -> list[dict]:
    values_by_suffix = {
        "number": (1, 2),
        "date": (date(2020, 3, 8), date(2020, 12, 31)),
        "hour": (0, 2, 25, None),
        "no": (*COUNTS, 61),
        "amount": (
            Decimal("0.05"),
            Decimal("-100.01"),
            Decimal("9999999999999999.99"),
            None,
        ),
    }
    string_values = ("LOGIN", "Outside_Bank", "with, comma", None)
    return [
        {
            c: rng.choice(values_by_suffix.get(c.rpartition("_")[2], string_values))
            for c in INPUT_COLUMNS[table]
        }
        for _ in range(40)
    ]


def write_edge_case_source(folder: Path, seed: int = 1) -> str:
    """Write the smallest sample tables with edge-case rows added and return the source directory."""
    rng = random.Random(seed)
    generators = {
        "base": _generate_extract_rows,
        "monthly": _generate_monthly_rows,
        "hourly": _generate_hourly_rows,
    }
    tables = {}
    for table in INPUT_COLUMNS:
        tables[table] = pq.read_table(
            f"{sample_dir('sf0.001')}/{table}.parquet"
        ).to_pylist()
        if generate_rows := generators.get(table.partition("_")[0]):
            tables[table] += generate_rows(rng, table)
    return write_inputs(folder, **tables)
