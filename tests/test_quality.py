"""Tests for data quality screen outputs and audits of stored warehouses."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelmart.loads.incremental import update_warehouse
from reelmart.loads.refresh import refresh_warehouse
from reelmart.loads.run_reports import RUN_REPORTS_DIR
from reelmart.operators.constraints import ForeignKey
from reelmart.plans.model import STAR_TABLES, TABLES
from reelmart.plans.settings import Settings
from reelmart.plans.star import StoredStar
from reelmart.quality import screens
from reelmart.quality.warehouse_audits import (
    audit_star,
    validate_warehouse,
    warehouse_constraint_audit,
)
from reelmart.sources.tables import TableSet
from tests.landings import make_lookup_row, write_landing, make_minimal_tables, make_row
from tests.support import values


def test_accepted_rejected_and_skipped_counts_sum_to_input_count(
    spark, odd, odd_rows, target
):
    screens.screen_rentals(spark, odd, target)
    screens.screen_payments(spark, odd, target)
    published_tables = TableSet.open(spark, target)
    for table in ("rental", "payment"):
        row_counts = [
            screens.read_accepted_rows(spark, target, table).count(),
            published_tables[f"{table}_errors"].count(),
            sum(values(published_tables[f"{table}_duplicates"], "skipped_rows")),
        ]
        assert all(row_counts) and sum(row_counts) == len(odd_rows[table])
    invalid_amount_ids = {
        payment["payment_id"]
        for payment in odd_rows["payment"]
        if (payment["amount"] or 0) <= 0
    }
    assert values(published_tables["payment_alerts"], "payment_id") == sorted(
        invalid_amount_ids
    )


def test_cleansing_persists_across_loads_and_retains_payments_for_rejected_rentals(
    spark, landing, target
):
    def open_published(subdir=""):
        return TableSet.open(spark, f"{target}/{subdir}")

    malformed_email = "made-up and malformed"
    later_update = {"last_update": "2006-01-01"}
    tables = make_minimal_tables(
        film=[make_row("film", 1), make_row("film", 2)],
        customer=[make_row("customer", 1, email=malformed_email)],
        staff=[make_row("staff", 1, email=malformed_email)],
        rental=[
            make_row("rental", 1, return_date="2005-01-01"),
            make_row("rental", 2, rental_date=None),
            make_row("rental", 3),
        ],
        payment=[
            make_row("payment", 1),
            make_row("payment", 1),
            make_row("payment", 2, amount="-4"),
            make_row("payment", 3, rental_id=2),
        ],
        address=[make_row("address", 1, city_id=2)],
    )
    write_landing(
        write_landing(landing, **tables),
        lookup=[make_lookup_row("city", 2, " nEW town", 1)],
    )
    loaded_tables = refresh_warehouse(
        spark, landing, target, Settings(cleanse=True)
    ).tables
    assert values(loaded_tables["fact_rental"], "rental_id", "return_date_key") == [
        (1, None),
        (3, None),
    ]
    assert values(loaded_tables["fact_payment"], "payment_id") == [1, 3]
    assert (
        values(loaded_tables["dim_customer"], "email")
        == values(loaded_tables["dim_staff"], "email")
        == [None]
    )
    reports = open_published(RUN_REPORTS_DIR)
    assert values(reports["film_review"], "film_id", "category_flagged") == [(2, True)]
    assert values(reports["payment_duplicates"]) == [(1, 1)]
    assert (
        dict(values(reports["reconciliation"], "metric", "difference"))[
            "payment_amount"
        ]
        == -4
    )

    backdated_rental = make_row(
        "rental", 3, rental_date="2005-02-01", return_date="2005-02-02", **later_update
    )
    write_landing(
        landing,
        rental=[backdated_rental],
        payment=[
            make_row("payment", 4, amount="0", **later_update),
            make_row("payment", 5, **later_update),
        ],
    )
    update_warehouse(spark, landing, target)
    assert values(open_published()["fact_rental"], "return_date_key") == [None, None]
    assert values(open_published()["fact_payment"], "payment_id") == [1, 3, 5]
    assert (
        values(open_published()["dim_customer"], "email")
        == values(open_published()["dim_staff"], "email")
        == [None]
    )
    assert values(open_published()["dim_location"], "city") == ["New Town"]
    assert values(open_published(RUN_REPORTS_DIR)["payment_alerts"], "payment_id") == [
        2,
        4,
    ]
    assert values(open_published(RUN_REPORTS_DIR)["cleared_returns"], "rental_id") == [
        1,
        3,
    ]


def test_published_warehouse_passes_audit_without_modification(spark, sample_warehouse):
    findings = {
        finding.table_name: finding[2:]
        for finding in validate_warehouse(spark, sample_warehouse).collect()
    }
    assert findings["fact_rental"] == findings["fact_payment"] == (0,) * 5
    assert findings["dim_film"] == (None,) * 5
    assert TableSet.open(spark, sample_warehouse).version == 1


def test_audit_detects_orphaned_facts(spark, landing):
    rentals = [
        make_row("rental", 1),
        make_row("rental", 2, customer_id=2),
        make_row("rental", 3, customer_id=2),
    ]
    write_landing(
        landing,
        **make_minimal_tables(
            customer=[make_row("customer", 1), make_row("customer", 2)], rental=rentals
        ),
    )
    tables = refresh_warehouse(spark, landing).tables
    first_customer_df = tables["dim_customer"].filter(F.col("customer_id") == 1)
    tables.write("dim_customer", first_customer_df.union(first_customer_df))
    findings = {
        finding.table_name: finding[1:]
        for finding in audit_star(StoredStar(tables)).collect()
    }
    assert findings["fact_rental"] == (3, 2, 0, 0, 0, 0)
    assert findings["fact_payment"] == (0, *[None] * 5)


def test_star_schema_declares_eighteen_foreign_keys():
    assert (
        sum(
            isinstance(constraint, ForeignKey)
            for table in STAR_TABLES
            for constraint in table.constraints()
        )
        == 18
    )


def test_constraint_audit_matches_brute_force_check(spark, odd, odd_load):
    table_data = {
        table.name: odd_load.tables[table.name].toArrow().to_pydict()
        for table in STAR_TABLES
    }
    expected = {}
    for table in STAR_TABLES:
        keys = list(
            zip(
                *(table_data[table.name][column] for column in table.primary_key),
                strict=True,
            )
        )
        expected[table.name, ", ".join(table.primary_key), "unique"] = len(keys) - len(
            set(keys)
        )
        for field in table.fields:
            non_null_values = [
                value
                for value in table_data[table.name][field.name]
                if value is not None
            ]
            if not (field.optional or field.support):
                expected[table.name, field.name, "not_null"] = len(keys) - len(
                    non_null_values
                )
            if field.width:
                expected[table.name, field.name, "width"] = sum(
                    len(value) > field.width for value in non_null_values
                )
            if field.limit:
                expected[table.name, field.name, "range"] = sum(
                    abs(value) > field.limit for value in non_null_values
                )
            if field.parent:
                parent_keys = set(
                    table_data[field.parent][TABLES[field.parent].primary_key[0]]
                )
                expected[table.name, field.name, "foreign_key"] = sum(
                    value not in parent_keys for value in non_null_values
                )
    assert {
        finding[:3]: finding.violations
        for finding in warehouse_constraint_audit(spark, odd).collect()
    } == expected
    assert {rule for (_, _, rule), count in expected.items() if count} == {
        "not_null",
        "width",
        "range",
        "foreign_key",
    }
