"""Run reports for full refreshes and incremental loads, stored separately from the warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from reelmart.loads.facts import quarantine_table
from reelmart.plans.settings import Settings
from reelmart.quality.cleansing import build_review_tables
from reelmart.quality.reconcile import reconcile
from reelmart.session import run_together
from reelmart.sources.landing import Sources
from reelmart.sources.tables import TableSet

# Warehouse subdirectory that holds one published report version per run.
RUN_REPORTS_DIR = "_reports"


def write_run_report(
    tables: TableSet, loaded: Sources, written: Callable[[str], DataFrame]
) -> TableSet:
    """Write a reconciliation of the ``loaded`` and ``written`` rows, plus review tables if cleansing is enabled."""
    report = TableSet.open(tables.spark, f"{tables.root}/{RUN_REPORTS_DIR}")
    report.drop(*report.names)
    report_dfs = {"reconciliation": reconcile(loaded, written)}
    if Settings.from_properties(tables.properties).cleanse:
        report_dfs |= build_review_tables(
            loaded, written("fact_rental"), tables[quarantine_table("payment")]
        )
    run_together(
        tables.spark,
        (partial(report.write, name, df) for name, df in report_dfs.items()),
    )
    return report


def publish_run_report(
    report: TableSet, violations: Sequence[str], warehouse_version: int | None
) -> None:
    """Publish a report with the run's violations and warehouse version, which is ``None`` for a rejected load."""
    report.properties.update(
        warehouse_version=str(warehouse_version or ""), faults="; ".join(violations)
    )
    report.publish()
