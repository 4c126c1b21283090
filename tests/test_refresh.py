"""Tests for full refreshes and single-table loads."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from reelmart.loads import tables as single
from reelmart.loads.incremental import update_warehouse
from reelmart.loads.refresh import refresh_warehouse
from reelmart.plans.calendar import Calendar
from reelmart.plans.model import TABLES
from reelmart.plans.settings import Settings
from reelmart.quality.warehouse_audits import validate_warehouse
from reelmart.reports.as_of import point_in_time_join, revenue_by_historic_country
from reelmart.reports.standard import monthly_revenue
from reelmart.sources.tables import TableSet
from tests.landings import write_landing, make_minimal_tables, make_row
from tests.support import (
    query_landing,
    assert_matches_specification,
    read_published_tables,
    get_physical_plan,
    stopped_at_publish,
    values,
)


def test_written_tables_match_declared_schemas(odd_load):
    for name, table in TABLES.items():
        assert odd_load.tables[name].dtypes == [
            (field.name, field.type) for field in table.fields
        ]


@pytest.mark.parametrize("table", ["rental", "payment"])
def test_every_fact_is_either_loaded_or_quarantined(odd, odd_load, table):
    loaded_ids, rejected_ids = (
        values(odd_load.tables[f"{prefix}_{table}"], f"{table}_id")
        for prefix in ("fact", "rejected")
    )
    assert loaded_ids and rejected_ids
    assert sorted(loaded_ids + rejected_ids) == [
        source_id
        for (source_id,) in query_landing(
            odd, f"SELECT {table}_id FROM {table}s ORDER BY 1"
        )
    ]


def test_key_maps_match_dimensions(odd, odd_load):
    for dimension in ("language", "actor", "film", "store", "staff", "customer"):
        columns = (f"{dimension}_id", f"{dimension}_key")
        key_map_rows, dim_rows = (
            values(odd_load.tables[f"{prefix}_{dimension}"], *columns)
            for prefix in ("key_map", "dim")
        )
        assert key_map_rows == dim_rows
    locations = query_landing(
        odd, "SELECT address_id, location_key FROM located_addresses ORDER BY 1"
    )
    assert (
        values(odd_load.tables["key_map_location"], "address_id", "location_key")
        == locations
    )


def test_rejected_load_is_retained_with_reasons_but_not_published(spark, odd_load):
    assert not odd_load.published
    assert TableSet.open(spark, odd_load.tables.root).names == []
    (rejected_tables,) = TableSet.refused(spark, odd_load.tables.root)
    assert "dim_film.language_key" in rejected_tables.properties["refused_because"]
    assert rejected_tables["dim_film"].count() == odd_load.tables["dim_film"].count()


@pytest.mark.parametrize(
    ("load", "table", "broken"),
    [
        (single.load_dim_film, "film", {"language_id": 9}),
        (single.load_dim_store, "store", {"address_id": 9}),
        (single.load_dim_staff, "staff", {"store_id": 9}),
        (single.load_dim_customer, "customer", {"address_id": 9}),
        (single.load_bridge_film_actor, "film_actor", {}),
    ],
)
def test_missing_required_key_leaves_published_table_unchanged(
    spark, landing, target, load, table, broken
):
    load(spark, write_landing(landing, **make_minimal_tables()), target)
    result_df = load(
        spark, write_landing(landing, **{table: [make_row(table, 2, **broken)]}), target
    )
    assert result_df.count() == (1 if table == "film_actor" else 2)
    assert TableSet.open(spark, target).version == 1


def test_repeated_or_interrupted_refresh_leaves_tables_unchanged(
    spark, landing, target
):
    write_landing(
        landing,
        **make_minimal_tables(
            rental=[make_row("rental", 1)], payment=[make_row("payment", 1)]
        ),
    )
    calendar_files = (
        refresh_warehouse(spark, landing, target).tables["dim_date"].inputFiles()
    )
    before = read_published_tables(spark, target)
    assert (
        refresh_warehouse(spark, landing, target).tables["dim_date"].inputFiles()
        == calendar_files
    )

    write_landing(landing, rental=[make_row("rental", 2)])
    with stopped_at_publish():
        refresh_warehouse(spark, landing, target)
    assert read_published_tables(spark, target) == before
    assert values(
        refresh_warehouse(spark, landing, target).tables["fact_rental"], "rental_id"
    ) == [1, 2]


def test_standalone_fact_load_uses_stored_dimensions(spark, landing, target):
    write_landing(landing, **make_minimal_tables(customer=[make_row("customer", 5)]))
    single.load_dim_customer(spark, landing, target)
    write_landing(
        landing,
        customer=[make_row("customer", 1)],
        rental=[make_row("rental", 1), make_row("rental", 2, customer_id=5)],
    )
    assert values(
        single.load_fact_rental(spark, landing, target), "rental_id", "customer_key"
    ) == [(2, 1)]
    single.load_dim_customer(spark, landing, target)
    assert values(
        single.load_fact_rental(spark, landing, target), "rental_id", "customer_key"
    ) == [(1, 2), (2, 1)]


def test_fact_keys_are_remapped_when_customers_are_reloaded_without_history(
    spark, landing, target
):
    write_landing(
        landing,
        **make_minimal_tables(
            rental=[make_row("rental", 1)], payment=[make_row("payment", 1)]
        ),
    )
    refresh_warehouse(spark, landing, target)
    later_update = {"last_update": "2006-01-01"}
    write_landing(
        landing,
        customer=[make_row("customer", 1, active=False, **later_update)],
        rental=[make_row("rental", 2, **later_update)],
    )
    update_warehouse(spark, landing, target)
    assert values(TableSet.open(spark, target)["fact_rental"], "customer_key") == [1, 2]

    assert values(
        single.load_dim_customer(spark, landing, target), "customer_key", "active"
    ) == [(1, False)]
    assert values(TableSet.open(spark, target)["fact_rental"], "customer_key") == [1, 1]
    assert set(values(validate_warehouse(spark, target), "missing_customers")) == {
        0,
        None,
    }


def test_dimension_load_that_would_orphan_facts_is_rejected(spark, tmp_path, target):
    single.load_fact_rental(
        spark,
        write_landing(
            tmp_path / "first", **make_minimal_tables(rental=[make_row("rental", 1)])
        ),
        target,
    )
    single.load_dim_staff(
        spark,
        write_landing(
            tmp_path / "second", **make_minimal_tables(staff=[make_row("staff", 2)])
        ),
        target,
    )
    (rejected_tables,) = TableSet.refused(spark, target)
    assert (
        rejected_tables.properties["refused_because"]
        == "fact_rental.staff_key (foreign_key): 1 rows"
    )


def test_as_of_reports_require_only_warehouse_with_history(spark, small_sample, target):
    for _ in range(2):
        assert_matches_specification(
            single.load_historic_facts,
            single.load_historic_facts(spark, small_sample, target),
            small_sample,
        )
    assert_matches_specification(
        revenue_by_historic_country,
        revenue_by_historic_country(spark, target),
        small_sample,
    )
    loaded_ids_df = TableSet.open(spark, target)["fact_payment"].select("payment_id")
    assert values(point_in_time_join(spark, target)) == values(
        point_in_time_join(spark, small_sample).join(loaded_ids_df, "payment_id")
    )


@pytest.mark.parametrize(
    "load", [single.load_dim_actor, single.load_dim_location, single.load_fact_rental]
)
def test_unreferenced_table_is_fully_overwritten(
    spark, small_sample, odd, target, load
):
    load(spark, small_sample, target)
    assert_matches_specification(load, load(spark, odd, target), odd)


def test_strict_load_is_rejected_for_unknown_customer(spark, landing, target):
    write_landing(
        landing, **make_minimal_tables(rental=[make_row("rental", 1, customer_id=9)])
    )
    result = refresh_warehouse(spark, landing, target, strict=True)
    assert result.faults == ["rejected_rental.rental_id (unloadable): 1 rows"]
    assert values(result.tables["rejected_rental"], "reject_rule") == [
        "unknown_customer"
    ]
    assert TableSet.open(spark, target).version == 0


def test_calendar_and_day_rule_are_configurable(spark, landing, target):
    rentals = [
        make_row(
            "rental", 1, rental_date="2024-05-24 23:00", return_date="2024-05-28 01:00"
        ),
        make_row("rental", 2),
    ]
    write_landing(
        landing,
        **make_minimal_tables(
            rental=rentals, payment=[make_row("payment", 1, payment_date="2024-06-01")]
        ),
    )
    settings = Settings(
        Calendar(date(2024, 1, 1), date(2024, 12, 31)), day_rule="calendar"
    )
    tables = refresh_warehouse(spark, landing, target, settings).tables
    assert values(tables["fact_rental"], "rental_id", "rental_duration_days") == [
        (1, 4)
    ]
    assert tables["dim_date"].count() == 366
    assert values(monthly_revenue(spark, target), "month_label") == ["2024-06"]


def test_missing_source_column_raises_error(spark, landing, target):
    write_landing(landing, **make_minimal_tables())
    (file,) = Path(landing, "src_rental.parquet").iterdir()
    pq.write_table(pq.read_table(file).drop_columns("return_date"), file)
    with pytest.raises(ValueError, match="lacks the columns return_date"):
        refresh_warehouse(spark, landing, target)


def test_facts_are_partitioned_by_month_and_sorted_by_customer(odd_load):
    assert "PartitionFilters: [isnotnull(month_key" in get_physical_plan(
        odd_load.tables["fact_rental"].filter("month_key = 1")
    )
    files = [
        Path(urlparse(file).path)
        for file in odd_load.tables["fact_rental"].inputFiles()
    ]
    assert len(files) > 12
    for file in files:
        file_data = pq.ParquetFile(file).read().to_pydict()
        assert {
            f"month_key={date_key // 100}" for date_key in file_data["rental_date_key"]
        } == {file.parent.name}
        assert file_data["customer_key"] == sorted(file_data["customer_key"])
