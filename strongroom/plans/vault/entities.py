"""Definitions of the six business entities stored in the vault."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame

from strongroom.functions.hashing import hash_diff, hash_key
from strongroom.plans.vault import cleaning


@dataclass(frozen=True)
class Entity:
    """A business entity definition, used to derive its hub, link and satellite.

    ``attributes`` maps satellite columns to their types. A change in any ``tracked`` column
    creates a new version; the order of those columns affects the stored ``hash_diff``.
    ``one_per_load`` deduplicates conflicting rows to one per key and load.
    """

    name: str
    raw: str
    key: str
    rules: Callable[[date], dict[str, Column]]
    attributes: Mapping[str, str]
    tracked: tuple[str, ...]
    one_per_load: bool = False

    @property
    def hk(self) -> str:
        """The name of the column that holds the hashed business key."""
        return f"{self.name}_hk"

    @property
    def hub(self) -> str:
        """The hub table name."""
        return f"hub_{self.name}"

    @property
    def link(self) -> str:
        """The customer link table name."""
        return f"lnk_customer_{self.name}"

    @property
    def satellite(self) -> str:
        """The satellite table name."""
        return f"sat_{self.name}_details"

    @property
    def earliest(self) -> list[str]:
        """The sort order whose first row per hash key supplies the hub's business key value."""
        return ["load_ts", f"{self.key} NULLS LAST"]

    def clean(self, raw_df: DataFrame, as_of: date) -> DataFrame:
        """Apply the cleaning rules to rows of the raw view."""
        return raw_df.withColumns(self.rules(as_of))

    def with_hashes(self, cleaned_df: DataFrame) -> DataFrame:
        """Add the hash key and ``hash_diff`` to cleaned rows."""
        return cleaned_df.withColumns(
            {self.hk: hash_key(self.key), "hash_diff": hash_diff(*self.tracked)}
        )


_CUSTOMER_ATTRIBUTES = {
    "client_sex": "string",
    "date_of_birth": "date",
    "legal_id": "string",
    "client_create_date": "date",
    "ib_register_date": "date",
    "eb_register_channel": "string",
    "sms": "string",
    "verify_method": "string",
    "staff_flag": "string",
}
CUSTOMER = Entity(
    name="customer",
    raw="raw_customer",
    key="customer_number",
    rules=cleaning.customer_rules,
    attributes=_CUSTOMER_ATTRIBUTES,
    tracked=tuple(_CUSTOMER_ATTRIBUTES),
    one_per_load=True,
)
ACCOUNT = Entity(
    name="account",
    raw="raw_deposit",
    key="account_id",
    rules=cleaning.account_rules,
    attributes={
        "balance": "decimal(18,2)",
        "is_balance_suspect": "int",
        "account_type": "string",
        "snapshot_month": "date",
        "open_date": "date",
        "close_date": "date",
        "is_open": "int",
    },
    tracked=("account_type", "balance", "open_date", "close_date", "snapshot_month"),
)
CARD = Entity(
    name="card",
    raw="raw_card",
    key="card_id",
    rules=cleaning.card_rules,
    attributes={
        "card_type": "string",
        "card_subtype": "string",
        "branch_code": "string",
        "branch_name": "string",
        "issue_date": "date",
        "status": "string",
    },
    tracked=("card_type", "card_subtype", "branch_code", "issue_date", "status"),
)
LOAN = Entity(
    name="loan",
    raw="raw_lending",
    key="loan_id",
    rules=cleaning.loan_rules,
    attributes={
        "loan_type": "string",
        "branch_code": "string",
        "branch_name": "string",
        "loan_amount": "decimal(18,2)",
        "loan_amount_flag": "string",
        "disbursement_date": "date",
        "is_disbursement_date_suspect": "int",
        "payoff_date": "date",
    },
    tracked=(
        "loan_type",
        "branch_code",
        "loan_amount",
        "disbursement_date",
        "payoff_date",
    ),
)
TRANSACTION = Entity(
    name="transaction",
    raw="raw_transaction",
    key="txn_id",
    rules=cleaning.transaction_rules,
    attributes={
        "trans_lv1": "string",
        "trans_lv2": "string",
        "trans_amount": "decimal(18,2)",
        "is_amount_suspect": "int",
        "trans_timestamp": "timestamp_ntz",
        "is_timestamp_null": "int",
        "is_lv_mismatch": "int",
        "currency": "string",
        "fin_inst_id": "string",
        "fin_inst_name": "string",
    },
    tracked=(
        "trans_lv1",
        "trans_lv2",
        "trans_amount",
        "trans_timestamp",
        "currency",
        "fin_inst_id",
    ),
)
ACTIVITY = Entity(
    name="activity",
    raw="raw_activity",
    key="event_id",
    rules=cleaning.activity_rules,
    attributes={
        "activity_name": "string",
        "is_activity_name_null": "int",
        "activity_timestamp": "timestamp_ntz",
        "is_timestamp_null": "int",
        "is_timestamp_unparseable": "int",
    },
    tracked=("activity_name", "activity_timestamp"),
)

OWNED_ENTITIES = (ACCOUNT, CARD, LOAN, TRANSACTION, ACTIVITY)
ENTITIES = (CUSTOMER, *OWNED_ENTITIES)
