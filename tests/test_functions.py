"""Column functions on single values. All malformed text here is made up for the tests."""

import hashlib
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from itertools import product

from strongroom.functions import calendar, hashing, money, parsing
from strongroom.functions.literals import sql_literal
from strongroom.functions.text import WHITESPACE, fit, normalise
from strongroom.sources.inputs import create_local_relation


def evaluate_cases(spark, column, cases, schema="x string"):
    """Evaluate ``column`` for each input in ``cases`` and return the results keyed by input."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = (
        create_local_relation(spark, rows, schema)
        .select(column)
        .toArrow()[0]
        .to_pylist()
    )
    return dict(zip(cases, results))


def md5(text):
    return hashlib.md5(text.encode()).hexdigest().upper()


def round_to_cents(value):
    """Round a fraction half away from zero to two decimal places."""
    return Decimal(
        int(abs(value) * 100 + Fraction(1, 2)) * (1 if value >= 0 else -1)
    ).scaleb(-2)


def test_null_markers_become_null_before_trimming(spark):
    cases = {
        None: None,
        "": None,
        "NULL": None,
        "#N/A N/A": None,
        "-1.#QNAN": None,
        " NULL": "NULL",
        "Null": "Null",
        "  ": "",
        "\ta b\u00a0": "a b",
        "\u200bx": "\u200bx",
        f"{WHITESPACE}é{WHITESPACE}": "é",
        "à": "à",
    }
    assert evaluate_cases(spark, normalise("x"), cases) == cases


def test_text_is_truncated_by_code_points_without_retrimming(spark):
    cases = {"😀😀😀😀": "😀😀😀", "ab cd": "ab ", "": "", None: None}
    assert evaluate_cases(spark, fit("x", 3), cases) == cases


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        'it\'s \\ "so"\n%_',
        -7,
        date(1, 1, 1),
        datetime(2024, 3, 10, 2, 30, 0, 1),
    ]
    assert list(spark.range(1).selectExpr(*map(sql_literal, values)).first()) == values


def test_timestamps_and_dates_are_parsed_strictly(spark):
    cases = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29T23:59:59.9999999": datetime(2024, 2, 29, 23, 59, 59, 999999),
        "0001-01-01": datetime(1, 1, 1),
        **dict.fromkeys(
            [
                "2023-02-29",
                "0000-01-01",
                "2024-1-5",
                "2024-01",
                "20240105",
                "2024-01-05 24:00:00",
                "2024-01-05 25:00:00",
                "2024-01-05 10:00",
                "2024-01-05 10:00:60",
                "2024-01-05 10:00:00+07:00",
                "2024-01-05 10:00:00.12345678",
                "2024-01-05\n",
                "today",
                "",
                None,
            ]
        ),
    }
    assert evaluate_cases(spark, parsing.parse_timestamp("x"), cases) == cases
    date_cases = {
        text: timestamp and timestamp.date() for text, timestamp in cases.items()
    }
    assert evaluate_cases(spark, parsing.parse_date("x"), date_cases) == date_cases


def test_parse_amount_accepts_only_plain_decimals(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "+.5": "0.50",
        "7.": "7",
        "0" * 40 + "1": "1",
    }
    invalid = [
        "1E7",
        "1,250.00",
        "12 500",
        "Infinity",
        ".",
        "-",
        "9999999999999999.995",
        "",
        None,
    ]
    cases = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert evaluate_cases(spark, parsing.parse_amount("x"), cases) == cases


def test_birth_date_is_parsed_with_first_matching_format(spark):
    cases = {
        "1996-01-02 00:00:00": ("DATETIME", date(1996, 1, 2)),
        "19831125": ("COMPACT", date(1983, 11, 25)),
        "not told": ("COMPACT", None),
        "11/01/2001": ("SLASH", date(2001, 11, 1)),
        "27/08/1991": ("SLASH", None),
        "27-08-1991": ("DAY_FIRST", date(1991, 8, 27)),
        "12-08-1991": ("MONTH_FIRST", date(1991, 12, 8)),
        "02-30-1991": ("MONTH_FIRST", None),
        "1996-01-02": ("NONE", None),
    }
    formats = evaluate_cases(spark, parsing.detect_birth_date_format("x"), cases)
    dates = evaluate_cases(spark, parsing.parse_birth_date("x"), cases)
    assert {text: (formats[text], dates[text]) for text in cases} == cases


def test_hash_key_ignores_case_and_hash_diff_does_not(spark):
    cases = {
        "straße": md5("STRASSE"),
        "": md5(""),
        None: md5("^^"),
        "a" * 300: md5("A" * 255),
    }
    assert evaluate_cases(spark, hashing.hash_key("x"), cases) == cases
    assert evaluate_cases(spark, hashing.hash_diff("x"), ["aB"]) == {"aB": md5("aB")}


def test_hash_diff_uses_canonical_strings_for_typed_values(spark):
    schema = "d date, a decimal(18,2), t timestamp_ntz"
    cases = {
        (date(2024, 3, 9), Decimal("-0.5"), datetime(2024, 3, 9, 7, 5, 0, 250000)): md5(
            "2024-03-09||-0.50||2024-03-09 07:05:00.2500000"
        ),
        (date(1, 1, 1), Decimal(0), datetime(2024, 3, 10, 2, 30)): md5(
            "0001-01-01||0.00||2024-03-10 02:30:00.0000000"
        ),
        (None, None, None): md5("^^||^^||^^"),
    }
    assert (
        evaluate_cases(spark, hashing.hash_diff("d", "a", "t"), cases, schema) == cases
    )


def test_weeks_start_on_sunday_and_january_first(spark):
    weeks = {"2022-01-01": 1, "2022-01-02": 2, "2024-12-31": 53, "2028-12-31": 54}
    cases = {date.fromisoformat(day): week for day, week in weeks.items()}
    assert evaluate_cases(spark, calendar.week_of_year("x"), cases, "x date") == cases


def test_divide_evenly_and_spread_amount_round_correctly_for_any_count(spark):
    amounts = [
        Decimal(text) for text in ("0.005", "-100.0149", "1.25", "99999999999999.9999")
    ]
    counts = (1, 2, 3, 80, 2**31 - 1)
    cases = [
        (a, seq, n) for a, n in product(amounts, counts) for seq in {1, (n + 1) // 2, n}
    ]
    schema = "a decimal(18,4), seq bigint, n int"

    division_cases = {
        (a, seq, n): round_to_cents(Fraction(a) / n) for a, seq, n in cases
    }
    assert (
        evaluate_cases(spark, money.divide_evenly("a", "n"), division_cases, schema)
        == division_cases
    )
    spread_cases = {
        (a, seq, n): round_to_cents(
            Fraction(a) * (1 + Fraction(3, 10) * (seq - Fraction(n + 1, 2)) / n)
        )
        for a, seq, n in cases
    }
    assert (
        evaluate_cases(
            spark, money.spread_amount("a", "seq", "n"), spread_cases, schema
        )
        == spread_cases
    )
