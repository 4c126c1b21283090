"""Tests for the point-in-time lookup of a fact's SCD Type 2 customer version."""

from __future__ import annotations

from datetime import date, datetime

from reelmart.plans.facts import FactKeyResolver
from reelmart.plans.settings import Settings
from tests.support import find_executed_plan_nodes


def test_resolves_customer_version_in_single_join(spark, no_broadcast):
    change_date = date(2007, 1, 1)
    tables = {
        "film_copy": spark.range(0),
        "key_map_staff": spark.createDataFrame([(1, 1)], "staff_id int, staff_key int"),
        "key_map_customer": spark.createDataFrame(
            [(1, 11)], "customer_id int, customer_key int"
        ),
        "dim_customer": spark.createDataFrame(
            [(1, 10, date(2006, 1, 1), change_date), (1, 11, change_date, None)],
            "customer_id int, customer_key int, eff_start_date date, eff_end_date date",
        ),
    }
    customer_years = [(1, 2005), (1, 2006), (1, 2007), (2, 2007)]
    payments_df = spark.createDataFrame(
        [
            (payment_id, customer_id, 1, datetime(year, 1, 1))
            for payment_id, (customer_id, year) in enumerate(customer_years)
        ],
        "payment_id int, customer_id int, staff_id int, payment_date timestamp_ntz",
    )
    resolved_df = FactKeyResolver.over_tables(
        tables, Settings(historic_customers=True)
    ).with_people("payment", payments_df, payments_df)
    assert {row.payment_id: row.customer_key for row in resolved_df.collect()} == {
        0: 10,
        1: 10,
        2: 11,
        3: None,
    }
    assert (
        sum(
            "customer_id" in join.leftKeys().toString()
            for join in find_executed_plan_nodes(resolved_df, "SortMergeJoin")
        )
        == 1
    )
