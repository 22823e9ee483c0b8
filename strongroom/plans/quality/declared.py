"""Definitions of the warehouse's 149 data tests."""

from collections.abc import Iterator

from strongroom.plans.quality.rules import (
    Rule,
    accepted_values,
    not_null,
    relationships,
    unique,
)
from strongroom.plans.vault.entities import (
    ACCOUNT,
    ACTIVITY,
    CARD,
    CUSTOMER,
    ENTITIES,
    LOAN,
    OWNED_ENTITIES,
    TRANSACTION,
)
from strongroom.sources.catalog import EXTRACTS

# Accepted values for each coded column after cleaning.
SEX_CODES = ("M", "F", "U")
ACCOUNT_TYPES = ("CURRENT", "TERM_DEPOSIT")
CARD_STATUSES = ("ACTIVE", "EXPIRED", "BLOCKED")
LOAN_TYPES = ("MORTGAGE", "BUSINESS", "PERSONAL", "AUTO")
LOAN_AMOUNT_FLAGS = ("VALID", "NULL_SOURCE", "NEGATIVE")


def _not_null_rules(table: str, *columns: str) -> list[Rule]:
    return [not_null(table, column) for column in columns]


def _unique_key_rules(table: str, *columns: str) -> list[Rule]:
    return [
        build_rule(table, column)
        for column in columns
        for build_rule in (not_null, unique)
    ]


def _binary_flag_rules(table: str, *columns: str) -> list[Rule]:
    return [accepted_values(table, column, (0, 1)) for column in columns]


def _source_rules() -> Iterator[Rule]:
    for extract in EXTRACTS.values():
        yield from _not_null_rules(
            extract.name, *sorted({extract.columns[0], CUSTOMER.key})
        )
    yield unique("base_transaction", TRANSACTION.key)


def _vault_rules() -> Iterator[Rule]:
    for entity in ENTITIES:
        yield from _unique_key_rules(entity.hub, entity.hk)
        yield not_null(entity.hub, entity.key)
        yield from _not_null_rules(entity.satellite, entity.hk, "hash_diff")
        yield relationships(entity.satellite, entity.hk, entity.hub)
    for entity in OWNED_ENTITIES:
        yield from _unique_key_rules(entity.link, f"{entity.link}_hk")
        for linked_entity in (CUSTOMER, entity):
            yield not_null(entity.link, linked_entity.hk)
            yield relationships(entity.link, linked_entity.hk, linked_entity.hub)
    yield not_null(CUSTOMER.hub, "record_source")
    yield not_null(CUSTOMER.satellite, "client_sex")
    yield accepted_values(CUSTOMER.satellite, "client_sex", SEX_CODES)
    yield accepted_values(ACCOUNT.satellite, "account_type", ACCOUNT_TYPES)
    yield accepted_values(CARD.satellite, "status", CARD_STATUSES)
    yield accepted_values(LOAN.satellite, "loan_type", LOAN_TYPES)
    yield accepted_values(LOAN.satellite, "loan_amount_flag", LOAN_AMOUNT_FLAGS)
    yield from _binary_flag_rules(
        TRANSACTION.satellite, "is_amount_suspect", "is_lv_mismatch"
    )
    yield from _binary_flag_rules(ACTIVITY.satellite, "is_activity_name_null")


def _dimension_rules() -> Iterator[Rule]:
    yield from _unique_key_rules("dim_customer", "dim_customer_sk")
    yield from _not_null_rules(
        "dim_customer", "customer_id", "current_flag", "valid_from", "valid_to"
    )
    yield from _binary_flag_rules("dim_customer", "current_flag")
    yield accepted_values("dim_customer", "client_sex", SEX_CODES).as_warning()
    yield from _unique_key_rules("dim_date", "date_id", "calendar_date")
    yield from _unique_key_rules("dim_currency", "currency_sk", "currency_code")
    yield from _binary_flag_rules("dim_currency", "is_domestic")
    yield from _unique_key_rules("dim_fin_inst", "fin_inst_sk", "fin_inst_id")
    yield from _unique_key_rules("dim_branch", "branch_sk", "branch_code")
    yield from _unique_key_rules("dim_card_subtype", "card_subtype_sk", "card_subtype")


def _fact_rules() -> Iterator[Rule]:
    fact = "fact_transactions"
    yield from _unique_key_rules(fact, "fact_txn_sk")
    yield not_null(fact, "txn_id")
    yield from _binary_flag_rules(fact, "is_amount_suspect", "is_lv_mismatch")
    yield not_null(fact, "trans_amount").as_warning()
    yield not_null(fact, "currency_sk").as_warning()
    yield relationships(fact, "date_id", "dim_date").as_warning()
    yield relationships(fact, "currency_sk", "dim_currency").as_warning()
    yield relationships(fact, "fin_inst_sk", "dim_fin_inst").as_warning()

    fact = "fact_card_snapshot"
    yield from _unique_key_rules(fact, "fact_card_sk")
    yield not_null(fact, "card_id")
    yield accepted_values(fact, "status", CARD_STATUSES)
    yield from _binary_flag_rules(fact, "is_active", "is_blocked", "is_expired")
    yield relationships(fact, "branch_sk", "dim_branch").as_warning()
    yield relationships(fact, "card_subtype_sk", "dim_card_subtype").as_warning()

    fact = "fact_loan_snapshot"
    yield from _unique_key_rules(fact, "fact_loan_sk")
    yield not_null(fact, "loan_id")
    yield accepted_values(fact, "loan_type", LOAN_TYPES)
    yield from _binary_flag_rules(fact, "is_outstanding")
    yield relationships(fact, "branch_sk", "dim_branch").as_warning()

    fact = "fact_account_snapshot"
    yield from _unique_key_rules(fact, "fact_account_snapshot_sk")
    yield not_null(fact, "account_id")
    yield accepted_values(fact, "account_type", ACCOUNT_TYPES)
    yield from _binary_flag_rules(fact, "is_balance_suspect", "is_open")
    yield relationships(
        fact, "customer_sk", "dim_customer", "dim_customer_sk"
    ).as_warning()


SOURCE_RULES = tuple(_source_rules())
VAULT_RULES = tuple(_vault_rules())
DIMENSION_RULES = tuple(_dimension_rules())
FACT_RULES = tuple(_fact_rules())


def get_declared_rules(layer: str | None = None) -> list[Rule]:
    """Return all rules, or only those for the ``source``, ``curated`` or ``mart`` layer."""
    rules = (*SOURCE_RULES, *VAULT_RULES, *DIMENSION_RULES, *FACT_RULES)
    selected = [rule for rule in rules if layer in (None, rule.layer)]
    if not selected:
        raise ValueError(f"no tests are declared for the layer {layer}")
    return selected
