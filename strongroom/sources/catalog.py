"""Catalog of the six source system extracts and their column parsers."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from strongroom.functions.parsing import parse_amount, parse_date
from strongroom.functions.text import fit
from strongroom.sources.inputs import Columns, read_input, to_ddl_schema


@dataclass(frozen=True)
class Extract:
    """A source table: string columns followed by the load timestamp, ``load_ts``."""

    name: str
    system: str
    readers: Mapping[str, Callable[[str], Column]]

    @property
    def columns(self) -> list[str]:
        """The string column names, in source order."""
        return list(self.readers)

    @property
    def _delivered(self) -> Columns:
        return {**dict.fromkeys(self.readers, "string"), "load_ts": "timestamp_ntz"}

    @property
    def schema(self) -> str:
        """The source schema as a DDL string."""
        return to_ddl_schema(self._delivered)

    @property
    def view(self) -> str:
        """The name of the typed view on this extract."""
        return self.name.replace("base_", "raw_")

    def folder(self, zone: str) -> str:
        """Return this extract's path under a landing or raw zone."""
        return f"{zone}/{self.system}/{self.name}"

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Read this extract from ``source_dir`` without cleaning or parsing its values."""
        return read_input(spark, source_dir, self.name, self._delivered)


def _text(width: int | None = None) -> Callable[[str], Column]:
    return partial(fit, width=width)


BASE_CUSTOMER = Extract(
    "base_customer",
    "customerprofile",
    {
        "customer_number": _text(50),
        "legal_id": _text(50),
        "client_sex": _text(10),
        "client_create_date": parse_date,
        "date_of_birth": _text(20),
        "ib_register_date": parse_date,
        "eb_register_channel": _text(50),
        "sms": _text(10),
        "verify_method": _text(50),
        "staff_flag": _text(10),
    },
)
BASE_DEPOSIT = Extract(
    "base_deposit",
    "products",
    {
        "account_id": _text(50),
        "customer_number": _text(50),
        "snapshot_month": parse_date,
        "account_type": _text(),
        "balance": parse_amount,
        "open_date": parse_date,
        "close_date": parse_date,
    },
)
BASE_CARD = Extract(
    "base_card",
    "products",
    {
        "card_id": _text(50),
        "customer_number": _text(50),
        "card_type": _text(20),
        "issue_date": parse_date,
        "status": _text(20),
        "card_subtype": _text(50),
        "branch_code": _text(20),
        "branch_name": _text(200),
    },
)
BASE_LENDING = Extract(
    "base_lending",
    "products",
    {
        "loan_id": _text(50),
        "customer_number": _text(50),
        "loan_amount": parse_amount,
        "disbursement_date": parse_date,
        "payoff_date": parse_date,
        "loan_type": _text(50),
        "branch_code": _text(20),
        "branch_name": _text(200),
    },
)
BASE_ACTIVITY = Extract(
    "base_activity",
    "onlinebanking",
    {
        "event_id": _text(50),
        "customer_number": _text(50),
        "activity_name": _text(100),
        "activity_timestamp": _text(30),
    },
)
BASE_TRANSACTION = Extract(
    "base_transaction",
    "onlinebanking",
    {
        "txn_id": _text(50),
        "customer_number": _text(50),
        "trans_lv1": _text(100),
        "trans_lv2": _text(100),
        "trans_amount": parse_amount,
        "trans_timestamp": _text(30),
        "currency": _text(10),
        "fin_inst_id": _text(50),
        "fin_inst_name": _text(200),
    },
)

EXTRACTS = {
    extract.name: extract
    for extract in (
        BASE_CUSTOMER,
        BASE_DEPOSIT,
        BASE_CARD,
        BASE_LENDING,
        BASE_ACTIVITY,
        BASE_TRANSACTION,
    )
}
