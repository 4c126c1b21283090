"""Tests for report results, physical plans and atomic dashboard publishing."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal

import pytest

from reelmart.plans.calendar import Calendar
from reelmart.plans.star import StarSchema
from reelmart.reports import standard, suites
from reelmart.reports.catalog import REPORTS
from reelmart.reports.exploration import revenue_cube
from reelmart.reports.films import revenue_for_actor_set
from reelmart.reports.periods import daily_activity
from reelmart.sources.tables import TableSet
from tests.landings import write_landing, make_minimal_tables, make_row
from tests.support import query_landing, get_physical_plan, values


def test_joining_fact_tables_does_not_fan_out(spark, landing):
    tables = make_minimal_tables(
        store=[make_row("store", 1), make_row("store", 2)],
        rental=[make_row("rental", rental_id) for rental_id in (1, 2)],
        payment=[
            make_row("payment", payment_id, amount="1") for payment_id in (1, 2, 3)
        ],
    )
    assert values(
        standard.store_performance(spark, write_landing(landing, **tables))
    ) == [
        (1, "Town", "Land", 2, 3, 3),
        (2, "Town", "Land", 0, 0, 0),
    ]


def test_late_return_rate_excludes_open_rentals(spark, landing):
    rentals = [
        make_row("rental", rental_id, return_date=day)
        for rental_id, day in enumerate(["2005-06-30", "2005-05-25", None])
    ]
    report_df = standard.late_returns_by_category(
        spark, write_landing(landing, **make_minimal_tables(rental=rentals))
    )
    assert values(report_df) == [("Drama", 2, 1, Decimal("50.00"))]


def test_top_films_breaks_ties_by_title(spark, landing):
    tables = make_minimal_tables(
        film=[
            make_row("film", i, title=title) for i, title in enumerate("kjihgfedcba")
        ],
        inventory=[make_row("inventory", i, film_id=i) for i in range(11)],
        rental=[make_row("rental", i, inventory_id=i) for i in range(11)],
    )
    ranked_films = standard.top_films_by_rentals(
        spark, write_landing(landing, **tables)
    ).collect()
    assert "".join(film.title for film in ranked_films) == "abcdefghij"


def test_actor_set_revenue_counts_each_payment_once(spark, landing):
    tables = make_minimal_tables(
        actor=[make_row("actor", actor_id) for actor_id in (1, 2, 3)],
        film_actor=[
            make_row("film_actor", 1, actor_id=actor_id) for actor_id in (1, 2, 2)
        ],
        rental=[make_row("rental", 1)],
        payment=[make_row("payment", 1, amount="4")],
    )
    write_landing(landing, **tables)
    assert values(revenue_for_actor_set(spark, landing, actor_ids=[1, 2])) == [
        (2005, 4, 1, 4)
    ]
    assert values(revenue_for_actor_set(spark, landing, actor_ids=[3])) == [
        (2005, 4, 0, 0)
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_udfs_cross_joins_or_global_windows(
    spark, sample_warehouse, no_broadcast, name
):
    plan = get_physical_plan(REPORTS[name](spark, sample_warehouse))
    assert not re.search(
        "Python|InPandas|CartesianProduct|BroadcastNestedLoopJoin", plan
    )
    assert not ("Window" in plan and "SinglePartition" in plan)


def test_landing_report_uses_predicate_pushdown_and_column_pruning(spark, small_sample):
    plan = get_physical_plan(standard.monthly_revenue(spark, small_sample))
    assert "GreaterThanOrEqual(payment_date" in plan
    assert not re.search("description|email|return_date|src_address|src_actor", plan)


def test_period_report_prunes_month_partitions(spark, small_sample, sample_warehouse):
    period = Calendar(date(2007, 6, 10), date(2007, 8, 20))
    warehouse_star, landing_star = (
        StarSchema.open(spark, location).during(period)
        for location in (sample_warehouse, small_sample)
    )
    assert re.search(
        r"PartitionFilters: .*>= 200706.*<= 200708",
        get_physical_plan(standard.monthly_revenue(spark, warehouse_star)),
    )
    daily_df = daily_activity(spark, warehouse_star)
    assert values(daily_df) == values(daily_activity(spark, landing_star))
    expected_sql = "SELECT 72, count(*) FROM loaded_rentals WHERE rental_date::DATE BETWEEN '2007-06-10' AND '2007-08-20'"
    assert [
        (daily_df.count(), sum(values(daily_df, "total_rentals")))
    ] == query_landing(small_sample, expected_sql)


def test_revenue_cube_does_not_shuffle_payments_per_grouping_set(
    spark, sample_warehouse
):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*)\)",
        get_physical_plan(revenue_cube(spark, sample_warehouse)),
    )
    assert shuffle_keys and not [
        keys for keys in shuffle_keys if "customer_id" in keys and "rolled_up" in keys
    ]


def test_suite_runs_only_selected_report(spark, sample_warehouse):
    summary_df = suites.run_report_suite(
        spark, sample_warehouse, only=["top_customers"]
    )
    assert values(summary_df, "report_name", "row_count") == [("top_customers", 10)]


def test_failed_dashboard_refresh_raises_and_preserves_previous_version(
    spark, sample_warehouse, target, monkeypatch
):
    suites.refresh_dashboard(spark, sample_warehouse, target)
    failing_report = suites.Report(
        lambda session, _: session.sql(
            "SELECT CAST(raise_error('no figures') AS INT) AS n"
        ),
        None,
    )
    monkeypatch.setitem(suites.DASHBOARD_RESULTS, "kpis", failing_report)
    with pytest.raises(Exception, match="no figures"):
        suites.refresh_dashboard(spark, sample_warehouse, target)
    results = TableSet.open(spark, target)
    assert (
        results.version,
        len(results.names),
        results.properties["warehouse_version"],
    ) == (1, 9, "1")
