"""Tests that incremental load steps are idempotent and safe to interrupt."""

from __future__ import annotations

from datetime import date

import pytest
from reelmart.loads.dimensions import add_locations
from reelmart.loads.history import merge_customer_history
from reelmart.loads.staged import (
    FINDINGS_TABLE,
    LIVE_PAYMENTS_TABLE,
    PaymentBatchPublisher,
)
from reelmart.operators.history import filter_effective_versions
from reelmart.plans import members
from reelmart.sources.landing import Sources, get_source_schema
from reelmart.sources.tables import TableSet
from tests.landings import write_landing, make_minimal_tables, make_row
from tests.support import stopped_at_publish, values


def make_source_df(spark, table, *rows):
    return spark.createDataFrame(rows, get_source_schema(table))


def test_change_reverted_in_later_batch_retires_version_without_reusing_key(
    spark, target
):
    tables = TableSet.open(spark, target)
    for address_id, updated_at in [
        (1, "2005-01-01"),
        (2, "2006-01-01 09:00"),
        (1, "2006-01-01 17:00"),
        (3, "2007-01-01"),
    ]:
        change = make_row("customer", 1, address_id=address_id, last_update=updated_at)
        merge_customer_history(
            tables, "history", make_source_df(spark, "customer", change)
        )
    assert values(tables["history"], "customer_key") == [1, 2, 3]
    assert values(
        filter_effective_versions(tables["history"]),
        "customer_key",
        "address_id",
        "eff_end_date",
    ) == [
        (1, 1, date(2007, 1, 1)),
        (3, 3, None),
    ]


def test_corrected_address_is_remapped_to_new_location_key(spark, landing, target):
    sources = Sources.open(spark, write_landing(landing, **make_minimal_tables()))
    tables = TableSet.open(spark, target)
    add_locations(tables, members.addresses(sources))
    updates_df = make_source_df(
        spark,
        "address",
        make_row("address", 1, address="2 Side Street"),
        make_row("address", 2, phone=""),
    )
    remapped_df = add_locations(
        tables, members.addresses(sources.replacing(address=updates_df))
    )
    assert values(remapped_df) == [(1, 2, True, "updated"), (2, 1, False, "inserted")]


def test_publishes_only_fully_valid_batches_and_supports_rollback(spark, target):
    publisher = PaymentBatchPublisher(
        target, spark.range(2).toDF("rental_id"), spark.range(2).toDF("customer_id")
    )

    def submit_batch(*rows):
        return publisher.offer(make_source_df(spark, "payment", *rows)).first()

    def read_live_payment_ids():
        return values(TableSet.open(spark, target)[LIVE_PAYMENTS_TABLE], "payment_id")

    assert submit_batch(
        make_row("payment", 1),
        make_row("payment", 1),
        make_row("payment", 2, rental_id=None),
    ) == (3, 1, 1, False, 0, 0)
    (rejected_tables,) = TableSet.refused(spark, target)
    assert values(rejected_tables[FINDINGS_TABLE]) == [
        (1, 1, 0, None),
        (2, 0, 1, "unknown_rental"),
    ]

    assert (
        submit_batch(make_row("payment", 3)).published
        and submit_batch(make_row("payment", 4)).published
    )
    with stopped_at_publish():
        submit_batch(make_row("payment", 5))
    assert read_live_payment_ids() == [4]
    TableSet.open(spark, target).roll_back()
    assert read_live_payment_ids() == [3]
