"""Tests that jobs avoid unnecessary scans."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import functions as F

from reelmart.loads.incremental import update_warehouse
from reelmart.loads.refresh import refresh_warehouse
from reelmart.loads.run_reports import RUN_REPORTS_DIR
from reelmart.operators.joins import MAX_ID_RANGES, prune_to_batch_keys
from reelmart.quality.screens import quality_rule_summary
from reelmart.reports.standard import kpis
from reelmart.reports.suites import refresh_dashboard
from reelmart.sources.tables import TableSet
from reelmart.streaming.facts import stream_rental_facts
from tests.landings import write_landing, make_minimal_tables, make_row
from tests.support import get_physical_plan, values

# One rental every two minutes from January to March. An early one is quarantined for an unknown staff member.
NUM_RENTALS = 60_000


def write_long_history(landing: str) -> str:
    timestamps = (
        datetime(2005, 1, 1) + timedelta(minutes=2 * i) for i in range(NUM_RENTALS)
    )
    rentals = [
        make_row("rental", rental_id, rental_date=ts, last_update=ts)
        for rental_id, ts in enumerate(timestamps)
    ]
    rentals[100]["staff_id"] = 9
    return write_landing(landing, **make_minimal_tables(rental=rentals))


def append_daily_increment(landing: str) -> None:
    dates = {"rental_date": "2005-03-25", "last_update": "2005-03-26"}
    write_landing(
        landing,
        rental=[
            make_row("rental", NUM_RENTALS - 5, return_date="2005-03-26", **dates),
            make_row("rental", NUM_RENTALS, **dates),
        ],
    )


@contextmanager
def unreadable_before_march(folder: Path) -> Iterator[None]:
    """Deliberately corrupt the pre-March Parquet files by zeroing their data pages, keeping footer statistics."""
    original_contents = {
        file: file.read_bytes()
        for file in folder.glob("*/month_key=20050[12]/*.parquet")
    }
    assert original_contents
    for file, content in original_contents.items():
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        file.write_bytes(
            content[:4] + bytes(len(content) - footer_size - 4) + content[-footer_size:]
        )
        file.with_name(f".{file.name}.crc").unlink()
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def test_incremental_load_skips_unaffected_partitions(spark, landing, target):
    refresh_warehouse(spark, write_long_history(landing), target)
    append_daily_increment(landing)
    with unreadable_before_march(Path(target, "fact_rental")):
        assert values(update_warehouse(spark, landing, target))[1] == (
            "fact_rental",
            1,
            1,
            NUM_RENTALS,
        )


def test_first_incremental_load_skips_fact_table_lookup(spark, landing, target):
    write_landing(
        landing,
        **make_minimal_tables(
            rental=[make_row("rental", 1), make_row("rental", 2, staff_id=9)],
            payment=[make_row("payment", 1)],
        ),
    )
    with patch("reelmart.loads.incremental.matching", side_effect=AssertionError):
        assert values(update_warehouse(spark, landing, target)) == [
            ("fact_payment", 1, 0, 1),
            ("fact_rental", 1, 0, 1),
        ]
    report_df = TableSet.open(spark, f"{target}/{RUN_REPORTS_DIR}")["reconciliation"]
    expected_differences = {
        "rental_rows": 1,
        "rental_count": 1,
        "payment_rows": 0,
        "payment_amount": 0,
    }
    assert dict(values(report_df, "metric", "difference")) == expected_differences


def test_micro_batch_skips_unaffected_partitions(spark, landing, target):
    stream_rental_facts(spark, write_long_history(landing), target)
    append_daily_increment(landing)
    with unreadable_before_march(Path(target, "rental_facts")):
        rentals_df = stream_rental_facts(spark, landing, target)
    assert rentals_df.agg(F.count("*"), F.count("return_date_key")).first() == (
        NUM_RENTALS,
        1,
    )


def test_range_pruning_excludes_widest_gaps_between_sparse_ids(spark):
    batch_df = spark.range(MAX_ID_RANGES * 3).selectExpr(
        "id div 3 * 1000 + id % 3 * 2 AS id"
    )
    assert (
        prune_to_batch_keys(spark.range(10**5), batch_df, "id").count()
        == MAX_ID_RANGES * 5
    )


def test_no_table_is_sampled_twice_for_hot_keys(spark, odd, no_broadcast):
    dataframe_class = type(spark.range(0))
    with patch.object(
        dataframe_class, "sample", autospec=True, side_effect=dataframe_class.sample
    ) as sample_spy:
        kpis(spark, odd)
    sampled_files = [
        tuple(call.args[0].inputFiles()) for call in sample_spy.call_args_list
    ]
    assert len(sampled_files) == len(set(sampled_files)) == 4


def test_rule_summary_counts_duplicates_and_validates_rows_in_one_scan(spark, odd):
    assert (
        len(
            re.findall(
                "ReadSchema: struct<payment_id",
                get_physical_plan(quality_rule_summary(spark, odd)),
            )
        )
        == 1
    )


def test_dashboard_reads_rentals_once_and_payments_twice(spark, sample_warehouse):
    writer_class = type(spark.range(0).write)
    with patch.object(
        writer_class, "__init__", autospec=True, side_effect=writer_class.__init__
    ) as writer_spy:
        refresh_dashboard(spark, sample_warehouse)
    input_files = [
        " ".join(call.args[1].inputFiles())
        for call in writer_spy.call_args_list
        if "row_count" not in call.args[1].columns
    ]
    assert [
        sum(f"/fact_{fact}/" in files for files in input_files)
        for fact in ("rental", "payment")
    ] == [1, 2]
