"""Check that jobs expressible in SQL match their SQL specs."""

import pytest
from strongroom.plans.warehouse import DerivedWarehouse
from strongroom.sql_specs import get_sql_spec
from tests.support import assert_matches_sql


def test_date_dimension_matches_sql_spec(spark, source):
    assert_matches_sql(
        DerivedWarehouse(spark, source)["dim_date"], source, get_sql_spec("dim_date")
    )
