"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from reelmart.cli import main
from reelmart.loads.run_reports import RUN_REPORTS_DIR
from reelmart.sources.tables import TableSet
from tests.landings import write_landing, make_minimal_tables, make_row
from tests.support import values


def test_build_update_query_and_roll_back(spark, landing, target, capsys):
    def query_rental_count():
        capsys.readouterr()
        assert (
            main(
                [
                    "sql",
                    target,
                    "SELECT concat(count(*), ' rentals') AS n FROM fact_rental",
                ],
                spark,
            )
            == 0
        )
        return capsys.readouterr().out

    write_landing(landing, **make_minimal_tables(rental=[make_row("rental", 1)]))
    assert main(["build", landing, target, "--last-day", "2012-12-31"], spark) == 0
    write_landing(
        landing,
        rental=[
            make_row("rental", 2, rental_date="2012-01-01", last_update="2012-01-01")
        ],
    )
    assert main(["update", landing, target], spark) == 0
    assert main(["audit", target], spark) == 0
    assert "2 rentals" in query_rental_count()
    assert main(["rollback", target], spark) == 0
    assert main(["compact", target, "fact_rental"], spark) == 0
    assert "1 rentals" in query_rental_count()


def test_rejected_build_and_failed_audit_exit_with_code_one(spark, odd, target):
    assert main(["build", odd, target], spark) == 1
    assert main(["audit", odd], spark) == 1


def test_update_reports_missing_required_key_and_exits_with_code_one(
    spark, landing, target
):
    assert (
        main(
            [
                "update",
                write_landing(
                    landing,
                    **make_minimal_tables(staff=[make_row("staff", 1, store_id=9)]),
                ),
                target,
            ],
            spark,
        )
        == 1
    )
    assert (
        "dim_staff.store_key"
        in TableSet.open(spark, f"{target}/{RUN_REPORTS_DIR}").properties["faults"]
    )
    assert main(["reconcile", landing, target], spark) == 0


def test_output_option_writes_full_report(spark, sample_warehouse, target):
    assert (
        main(["--output", target, "report", sample_warehouse, "top_renters"], spark)
        == 0
    )
    assert spark.read.parquet(target).count() == 10


def test_stream_processes_available_data_and_exits(spark, landing, target):
    assert (
        main(
            [
                "stream",
                write_landing(landing, **make_minimal_tables()),
                target,
                "stream_customer_history",
            ],
            spark,
        )
        == 0
    )
    assert values(TableSet.open(spark, target)["customer_history"], "customer_id") == [
        1
    ]


def test_unknown_report_exits_with_usage_error():
    with pytest.raises(SystemExit, match="2"):
        main(["report", "anywhere", "no_such_report"])
