"""Tests for incremental loads applied after a full refresh."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from reelmart.loads.incremental import update_warehouse
from reelmart.loads.refresh import refresh_warehouse
from reelmart.loads.run_reports import RUN_REPORTS_DIR
from reelmart.plans.calendar import Calendar
from reelmart.plans.settings import Settings
from reelmart.quality.warehouse_audits import reconciliation, warehouse_constraint_audit
from reelmart.reports.standard import kpis, top_customers
from reelmart.sources.tables import TableSet
from tests.landings import make_lookup_row, write_landing, make_minimal_tables, make_row
from tests.support import read_published_tables, stopped_at_publish, values

LATER_TIMESTAMP = "2006-03-01 10:00"


@pytest.fixture(scope="module")
def updated(spark, tmp_path_factory):
    """Run a full refresh, land every type of source change, then interrupt and retry an incremental load."""
    base_dir = tmp_path_factory.mktemp("incremental")
    landing = str(base_dir / "landing")
    warehouse = str(base_dir / "warehouse")
    early_timestamp = "2004-06-01"
    initial_tables = make_minimal_tables(
        address=[
            make_row("address", 1),
            make_row("address", 2, city_id=2, last_update=early_timestamp),
        ],
        actor=[make_row("actor", 5)],
        film_actor=[make_row("film_actor", 1, actor_id=5)],
        inventory=[
            make_row("inventory", 1),
            make_row("inventory", 2, film_id=0, last_update=early_timestamp),
        ],
        rental=[
            make_row("rental", 1),
            make_row("rental", 2, customer_id=0, last_update=early_timestamp),
            make_row("rental", 3, inventory_id=2, last_update=early_timestamp),
            make_row("rental", 4, return_date="2005-05-26"),
            make_row("rental", 6, staff_id=9, last_update=early_timestamp),
        ],
        payment=[
            make_row("payment", 1),
            make_row("payment", 2, rental_id=5, last_update=early_timestamp),
        ],
    )
    assert refresh_warehouse(
        spark, write_landing(landing, **initial_tables), warehouse
    ).published
    write_landing(
        landing,
        lookup=[
            make_lookup_row("city", 2, "Newtown", 1),
            make_lookup_row("category", 2, "Action"),
        ],
        actor=[make_row("actor", 1, last_update=LATER_TIMESTAMP)],
        film=[make_row("film", 0, last_update=LATER_TIMESTAMP)],
        film_actor=[make_row("film_actor", 0, actor_id=1)],
        film_category=[make_row("film_category", 1, category_id=2)],
        customer=[
            make_row("customer", 0, last_update=LATER_TIMESTAMP),
            make_row(
                "customer",
                1,
                address_id=2,
                last_name="Moved",
                last_update=LATER_TIMESTAMP,
            ),
        ],
        rental=[
            make_row(
                "rental",
                1,
                return_date="2005-05-30",
                customer_id=9,
                inventory_id=2,
                last_update=LATER_TIMESTAMP,
            ),
            make_row("rental", 4, last_update=LATER_TIMESTAMP),
            make_row(
                "rental", 5, rental_date="2006-03-01", last_update=LATER_TIMESTAMP
            ),
        ],
        payment=[
            make_row("payment", 1),
            make_row("payment", 3, amount="5", last_update=LATER_TIMESTAMP),
        ],
    )
    with stopped_at_publish():
        update_warehouse(spark, landing, warehouse)
    summary = values(update_warehouse(spark, landing, warehouse))
    return SimpleNamespace(
        landing=landing,
        root=warehouse,
        summary=summary,
        tables=TableSet.open(spark, warehouse),
    )


def test_retry_after_interruption_does_not_lose_or_duplicate_rows(updated):
    assert updated.summary == [("fact_payment", 2, 0, 3), ("fact_rental", 3, 2, 5)]


def test_surrogate_keys_are_stable_when_smaller_ids_arrive(updated):
    assert values(updated.tables["dim_actor"], "actor_key", "actor_id") == [
        (1, 5),
        (2, 1),
    ]
    assert values(updated.tables["dim_category"], "category_key", "category_id") == [
        (1, 1),
        (2, -1),
        (3, 2),
    ]
    assert values(updated.tables["bridge_film_actor"]) == [(1, 1), (2, 2)]


def test_applies_film_category_changes_without_timestamps(updated):
    assert values(updated.tables["dim_film"], "film_key", "category_name") == [
        (1, "Action"),
        (2, "Uncategorized"),
    ]
    assert values(updated.tables["bridge_film_category"]) == [
        (1, 1, False),
        (1, 3, True),
    ]


def test_address_change_is_scd2_and_name_change_is_scd1(updated):
    columns = (
        "customer_key",
        "customer_id",
        "last_name",
        "location_key",
        "eff_end_date",
        "is_current",
    )
    assert values(updated.tables["dim_customer"], *columns) == [
        (1, 1, "Moved", 1, date(2006, 3, 1), False),
        (2, 0, "Customer", 1, None, True),
        (3, 1, "Moved", 2, None, True),
    ]


def test_updates_only_return_fields_and_revalidates_quarantined_rentals(updated):
    assert values(
        updated.tables["fact_rental"],
        "rental_id",
        "customer_key",
        "film_key",
        "days_overdue",
    ) == [
        (1, 1, 1, 2),
        (2, 2, 1, None),
        (3, 3, 2, None),
        (4, 1, 1, None),
        (5, 3, 1, None),
    ]
    assert values(updated.tables["rejected_rental"], "rental_id", "reject_rule") == [
        (6, "unknown_staff")
    ]


def test_new_payment_uses_latest_rental_record(updated):
    assert values(updated.tables["fact_payment"], "payment_id", "film_key") == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]


def test_reports_aggregate_across_customer_versions(spark, updated):
    assert values(top_customers(spark, updated.root)) == [
        (1, "Cy Moved", "Newtown", "Land", Decimal("10.98"), 3)
    ]
    assert kpis(spark, updated.root).first().total_customers == 2


def test_run_reconciliation_matches_full_source_reconciliation(spark, updated):
    expected = values(
        reconciliation(spark, updated.landing, updated.root), "metric", "difference"
    )
    reports = TableSet.open(spark, f"{updated.root}/{RUN_REPORTS_DIR}")
    assert values(reports["reconciliation"], "metric", "difference") == expected
    assert dict(expected)["rental_rows"] == 1


def test_no_constraint_violations(spark, updated):
    assert set(
        values(warehouse_constraint_audit(spark, updated.root), "violations")
    ) == {0}


def test_incremental_load_is_idempotent(spark, updated):
    before = read_published_tables(spark, updated.root)
    summary_df = update_warehouse(spark, updated.landing, updated.root)
    assert values(summary_df, "inserted_rows", "updated_rows") == [(0, 0), (0, 0)]
    assert read_published_tables(spark, updated.root) == before


def test_supports_calendar_extension_and_point_in_time_customer_keys(
    spark, landing, target
):
    settings = Settings(historic_customers=True)
    rental_dates = ["2005-01-15", "2006-02-28 23:59", "2006-03-01 00:01", "2012-01-01"]
    tables = make_minimal_tables(
        customer=[
            make_row("customer", 1, create_date="2005-02-01", last_update="2005-02-01"),
            make_row("customer", 1, active=False, last_update=LATER_TIMESTAMP),
        ],
        rental=[
            make_row("rental", rental_id, rental_date=day)
            for rental_id, day in enumerate(rental_dates)
        ],
    )
    assert values(
        update_warehouse(spark, write_landing(landing, **tables), target, settings),
        "row_count",
    ) == [0, 3]

    extended_settings = replace(
        settings, calendar=Calendar(last_day=date(2012, 12, 31))
    )
    update_warehouse(spark, landing, target, extended_settings)
    stored_tables = TableSet.open(spark, target)
    assert values(stored_tables["fact_rental"], "rental_id", "customer_key") == [
        (0, 1),
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    assert stored_tables["dim_date"].count() == 2922
    for incompatible_settings in (
        settings,
        replace(extended_settings, day_rule="calendar"),
    ):
        with pytest.raises(ValueError, match="full refresh"):
            update_warehouse(spark, landing, target, incompatible_settings)
