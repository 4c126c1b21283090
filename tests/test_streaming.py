"""Tests that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import re
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from reelmart.loads.facts import quarantine_table
from reelmart.sources.tables import TableSet
from reelmart.streaming.facts import (
    stream_daily_revenue,
    stream_payment_facts,
    stream_rental_facts,
)
from reelmart.streaming.history import stream_customer_history
from reelmart.streaming.matching import stream_payment_matching
from tests.landings import write_landing, make_minimal_tables, make_row
from tests.support import (
    assert_matches_specification,
    configured,
    get_physical_plan,
    stopped_at_publish,
    values,
)


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (stream_rental_facts, ["rental"]),
        (stream_payment_facts, ["payment"]),
        (stream_daily_revenue, ["payment"]),
        (stream_customer_history, ["customer"]),
        (stream_payment_matching, ["rental", "payment"]),
    ],
)
def test_stream_matches_batch_result_with_out_of_order_data_and_restarts(
    spark, odd_rows, landing, target, job, streamed
):
    def write_batch(batch_index):
        write_landing(
            landing, **{table: odd_rows[table][batch_index::3] for table in streamed}
        )

    write_landing(
        landing,
        **{table: rows for table, rows in odd_rows.items() if table not in streamed},
    )
    write_batch(0)
    write_batch(1)
    with stopped_at_publish(2):
        job(spark, landing, target, files_per_batch=1)
    # Stop again between publishing and checkpointing the second batch. Any quarantine table is published first.
    has_quarantine = quarantine_table(streamed[0]) in TableSet.open(spark, target)
    with stopped_at_publish(2 if has_quarantine else 1, just_after=True):
        job(spark, landing, target, files_per_batch=1)
    write_batch(2)
    assert_matches_specification(
        job, job(spark, landing, target, files_per_batch=1), landing
    )


@pytest.mark.parametrize("hot", [False, True])
def test_large_batch_aggregation_scales_partitions_and_salts_hot_keys(
    spark, landing, hot
):
    payments = [
        make_row("payment", i, rental_id=7 if hot and i % 4 else i + 100)
        for i in range(3000)
    ]
    write_landing(
        landing,
        **make_minimal_tables(
            rental=[make_row("rental", i) for i in range(2000)], payment=payments
        ),
    )
    plans, original_stage = [], TableSet.stage

    def capture_plan_and_stage(tables, df):
        if "status" in df.columns:
            plans.append(get_physical_plan(df))
        return original_stage(tables, df)

    small_partitions_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}
    with configured(spark, small_partitions_conf), patch.object(
        TableSet, "stage", capture_plan_and_stage
    ):
        assert_matches_specification(
            stream_payment_matching, stream_payment_matching(spark, landing), landing
        )
    shuffle_keys, num_partitions = re.search(
        r"hashpartitioning\((.*), (\d+)\)", plans[0]
    ).groups()
    assert int(num_partitions) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert ("_lane" in shuffle_keys) == hot


def test_latest_record_determines_whether_rental_is_loaded_or_quarantined(
    spark, landing, target
):
    def ingest_batch(**tables):
        loaded_customer_ids = values(
            stream_rental_facts(spark, write_landing(landing, **tables), target),
            "customer_id",
        )
        return loaded_customer_ids, values(
            TableSet.open(spark, target)["rejected_rental"], "reject_rule"
        )

    assert ingest_batch(**make_minimal_tables(rental=[make_row("rental", 1)])) == (
        [1],
        [],
    )
    assert ingest_batch(
        rental=[make_row("rental", 1, customer_id=2, last_update="2007-01-01")]
    ) == ([], ["unknown_customer"])
    assert ingest_batch(rental=[make_row("rental", 1, last_update="2006-01-01")]) == (
        [],
        ["unknown_customer"],
    )
    assert ingest_batch(customer=[make_row("customer", 2)]) == ([2], [])


def test_quarantined_payment_is_loaded_after_rental_arrives(spark, landing, target):
    assert stream_daily_revenue(
        spark,
        write_landing(landing, **make_minimal_tables(payment=[make_row("payment", 1)])),
        target,
    ).isEmpty()
    revenue_df = stream_daily_revenue(
        spark, write_landing(landing, rental=[make_row("rental", 1)]), target
    )
    assert values(revenue_df, "payment_count") == [1]
    assert TableSet.open(spark, target)["rejected_payment"].isEmpty()


def test_late_change_with_old_file_mtime_backdates_existing_version(
    spark, landing, target
):
    write_landing(
        landing,
        customer=[
            make_row("customer", 1),
            make_row("customer", 1, address_id=2, last_update="2008-01-01"),
        ],
    )
    stream_customer_history(spark, landing, target)
    write_landing(
        landing,
        customer=[make_row("customer", 1, address_id=2, last_update="2006-01-01")],
    )
    for file in Path(landing).glob("*/*.parquet"):
        os.utime(file, (10**9, 10**9))
    history_df = stream_customer_history(spark, landing, target)
    assert values(history_df, "address_id", "eff_start_date") == [
        (1, date(2005, 1, 1)),
        (2, date(2006, 1, 1)),
    ]


def test_stream_without_input_files_returns_empty_table(spark, landing, target):
    Path(landing, "src_customer.parquet").mkdir(parents=True)
    assert stream_customer_history(spark, landing, target).isEmpty()
