"""Tests for full refresh and backfill runs."""

from datetime import date, datetime

import pytest
from strongroom.plans.runs import queries
from strongroom.plans.warehouse import MART_TABLES, StoredWarehouse
from strongroom.sql_specs import get_sql_spec, inline_dependencies
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    database,
    collect_sorted_rows,
)

STAGES = ("convert_landing", "refresh_vault", "rebuild_mart", "run_and_report")


def fetch_sql_rows(source_dir, query):
    return (
        database(source_dir)
        .sql(inline_dependencies(query))
        .to_arrow_table()
        .to_pylist()
    )


def test_backfill_matches_loading_expanded_summaries_as_extracts(
    spark, source, inputs, target
):
    def build_extract_rows(product):
        rows = fetch_sql_rows(
            source, f'SELECT COLUMNS(*)::TEXT AS "\\0" FROM explode_{product}'
        )
        return [{**row, "load_ts": datetime(2021, 1, 1)} for row in rows]

    products = ("deposit", "card", "lending", "activity", "transaction")
    extracts_dir = inputs(
        base_customer=fetch_sql_rows(source, "SELECT * FROM base_customer"),
        **{f"base_{product}": build_extract_rows(product) for product in products},
    )
    fact_tables = {
        "account": "fact_account_snapshot",
        "card": "fact_card_snapshot",
        "loan": "fact_loan_snapshot",
        "activity": "fact_activity_monthly",
        "transaction": "fact_transactions",
    }
    expected_sql = " UNION ALL ".join(f"""SELECT '{entity}' AS entity,
            (SELECT count(*) FROM vault_hubs WHERE entity = '{entity}') AS hub_rows,
            (SELECT count(*) FROM vault_links WHERE entity = '{entity}') AS link_rows,
            (SELECT coalesce(sum(link_count), 0)::BIGINT FROM check_orphan_links
                WHERE entity = '{entity}') AS orphan_links,
            count(*) AS satellite_rows,
            count(DISTINCT ({entity}_hk, hash_diff)) AS version_count,
            (SELECT count(*) FROM {fact}) AS fact_rows
        FROM sat_{entity}_details""" for entity, fact in fact_tables.items())

    first_run = collect_sorted_rows(queries.history_backfill(spark, source, target))
    counts_df = queries.history_backfill(spark, source, target)

    assert_rows_equal(counts_df, first_run)
    assert_matches_sql(counts_df, extracts_dir, inline_dependencies(expected_sql))
    warehouse = StoredWarehouse(spark, target)
    assert set(MART_TABLES) <= set(warehouse.tables())
    for fact in fact_tables.values():
        assert_matches_sql(warehouse[fact], extracts_dir, get_sql_spec(fact))
