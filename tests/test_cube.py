"""Tests that the revenue cube counts paying customers exactly without expanding them for every grouping set."""

from __future__ import annotations

from reelmart.operators.sizing import estimate_small_task_count
from reelmart.reports.exploration import revenue_cube
from tests.landings import write_landing, make_minimal_tables, make_row
from tests.support import configured, find_executed_plan_nodes

NUM_CUSTOMERS = 50


def test_only_finest_grain_cells_are_expanded_for_grouping_sets(spark, landing):
    customer_ids = range(1, NUM_CUSTOMERS + 1)
    visits = (("2005-05-24", 2), ("2006-05-24", 1), ("2006-06-24", 1))
    tables = make_minimal_tables(
        customer=[make_row("customer", customer_id) for customer_id in customer_ids],
        store=[make_row("store", 1), make_row("store", 2)],
        inventory=[make_row("inventory", 1), make_row("inventory", 2, store_id=2)],
        rental=[make_row("rental", 1), make_row("rental", 2, inventory_id=2)],
        payment=[
            make_row(
                "payment",
                3 * customer_id + i,
                customer_id=customer_id,
                payment_date=payment_date,
                rental_id=rental_id,
            )
            for customer_id in customer_ids
            for i, (payment_date, rental_id) in enumerate(visits)
        ],
    )
    cube_df = revenue_cube(spark, write_landing(landing, **tables))
    assert [cell.paying_customers for cell in cube_df.collect()] == [NUM_CUSTOMERS] * 28
    assert [
        node.metrics().apply("numOutputRows").value()
        for node in find_executed_plan_nodes(cube_df, "Generate")
    ] == [2 * 16]


def test_small_task_count_scales_with_row_count(spark):
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        assert [
            estimate_small_task_count(spark.range(1024 * size))
            for size in (1, 10, 100, 10_000)
        ] == [None, 10, 100, 128]
