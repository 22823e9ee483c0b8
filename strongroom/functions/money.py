"""Exact decimal arithmetic on monetary amounts, and lookups for supported currencies."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.functions.literals import sql_literal


class Currency(NamedTuple):
    """A currency and its fixed exchange rate in VND per unit."""

    name: str
    vnd_rate: int


DOMESTIC_CURRENCY = "VND"
CURRENCIES = {
    "VND": Currency("Vietnamese Dong", 1),
    "USD": Currency("US Dollar", 25_450),
    "EUR": Currency("Euro", 27_600),
    "GBP": Currency("British Pound", 32_100),
}


def _currency_case_sql(code: str, field: str) -> str:
    branches = " ".join(
        f"WHEN '{iso_code}' THEN {sql_literal(getattr(currency, field))}"
        for iso_code, currency in CURRENCIES.items()
    )
    return f"CASE {code} {branches} END"


def currency_code(currency: str) -> Column:
    """Upper-case a source currency code, defaulting null to the domestic currency."""
    return F.expr(f"upper(coalesce({currency}, '{DOMESTIC_CURRENCY}'))")


def currency_name(code: str) -> Column:
    """Look up the name for a currency code, defaulting to ``Other``."""
    return F.expr(f"coalesce({_currency_case_sql(code, 'name')}, 'Other')")


def vnd_rate(code: str) -> Column:
    """Look up the exchange rate in VND per unit; return null for an unknown currency code."""
    return F.expr(_currency_case_sql(code, "vnd_rate"))


def exact_sum(amount: str) -> Column:
    """Sum amounts at maximum decimal precision; return null if there are none."""
    return F.expr(f"sum(CAST({amount} AS DECIMAL(38,2)))")


def total(amount: str) -> Column:
    """Sum amounts at maximum decimal precision; return 0 if there are none."""
    return F.expr(f"coalesce(sum(CAST({amount} AS DECIMAL(38,2))), 0)")


def _divide_half_up(amount: str, divisor: str) -> Column:
    """Divide by a positive integer, rounding half away from zero to cents.

    Integer division is exact and avoids the double rounding that decimal division would cause.
    """
    cents = f"(abs({amount}) * 200 + {divisor}) div (2L * {divisor})"
    return F.expr(f"CAST(({cents}) * IF({amount} < 0, -0.01, 0.01) AS DECIMAL(18,2))")


def divide_evenly(amount: str, num_parts: str) -> Column:
    """Return one of ``num_parts`` equal shares; the rounding remainder is not allocated."""
    return _divide_half_up(f"({amount})", f"({num_parts})")


def spread_amount(
    average: str, position: str, count: str, spread_percent: int = 30
) -> Column:
    """Return the amount at ``position`` among ``count`` evenly spaced around ``average``."""
    numerator = f"200L * {count} + {spread_percent} * (2L * {position} - {count} - 1)"
    return _divide_half_up(
        f"({average} * CAST({numerator} AS DECIMAL(14,0)))", f"(200L * {count})"
    )
