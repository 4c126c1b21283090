"""The command line, for schedulers and for people. A load with faults or a failed audit exits with 1."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.loads import transfer
from reelmart.loads.incremental import load_changes
from reelmart.loads.refresh import refresh_warehouse
from reelmart.mining.forecast import revenue_forecast
from reelmart.mining.lateness import late_return_risk
from reelmart.mining.networks import (
    actor_influence,
    customer_households,
    films_rented_together,
)
from reelmart.mining.recommendations import film_recommendations
from reelmart.mining.segments import customer_segments
from reelmart.plans.settings import DAY_COUNT_RULES, Settings
from reelmart.plans.star import StoredStar
from reelmart.quality import screens, source_audits, warehouse_audits
from reelmart.reports import as_of, suites
from reelmart.reports.catalog import REPORTS
from reelmart.reports.standard import table_sizes
from reelmart.session import build_session
from reelmart.sources.database import Database
from reelmart.sources.tables import TableSet
from reelmart.streaming.facts import (
    stream_daily_revenue,
    stream_payment_facts,
    stream_rental_facts,
)
from reelmart.streaming.history import stream_customer_history
from reelmart.streaming.matching import stream_payment_matching

Arguments = argparse.Namespace


def _index_by_name(
    *jobs: Callable[..., DataFrame]
) -> dict[str, Callable[..., DataFrame]]:
    return {job.__name__: job for job in jobs}


QUERY_JOBS = REPORTS | _index_by_name(
    as_of.point_in_time_join,
    as_of.revenue_by_historic_country,
    actor_influence,
    customer_households,
    customer_segments,
    film_recommendations,
    films_rented_together,
    late_return_risk,
    revenue_forecast,
    screens.quality_rule_summary,
    source_audits.constraint_audit,
    source_audits.orphan_references,
    source_audits.strict_key_check,
    source_audits.unmatched_payments,
    warehouse_audits.quarantine_summary,
    warehouse_audits.warehouse_constraint_audit,
)
STREAMING_JOBS = _index_by_name(
    stream_rental_facts,
    stream_payment_facts,
    stream_daily_revenue,
    stream_customer_history,
    stream_payment_matching,
)


def land(spark: SparkSession, args: Arguments) -> None:
    """Copy the operational database, named by the 'source' settings, into a landing folder."""
    _write_or_show(
        transfer.land_database(
            Database.from_settings(spark, "source"), args.landing, args.connections
        ),
        args,
    )


def build(spark: SparkSession, args: Arguments) -> int:
    """Rebuild the warehouse from a landing."""
    outcome = refresh_warehouse(
        spark, args.landing, args.warehouse, _resolve_settings(spark, args), args.strict
    )
    _write_or_show(table_sizes(spark, StoredStar(outcome.tables)), args)
    return 0 if outcome.published else 1


def update(spark: SparkSession, args: Arguments) -> int:
    """Load what has changed in the landing since the warehouse's last load."""
    summary, outcome = load_changes(
        TableSet.open(spark, args.warehouse),
        args.landing,
        _resolve_settings(spark, args),
    )
    _write_or_show(summary, args)
    return 1 if outcome.faults else 0


def reconcile(spark: SparkSession, args: Arguments) -> None:
    """Compare the landing's counts and revenue with the warehouse's facts."""
    _write_or_show(
        warehouse_audits.reconciliation(spark, args.landing, args.warehouse), args
    )


def audit(spark: SparkSession, args: Arguments) -> int:
    """Count the warehouse's tables and the fact keys that match no dimension row."""
    findings = warehouse_audits.validate_warehouse(spark, args.warehouse)
    _write_or_show(findings, args)
    return (
        0
        if findings.filter(
            " OR ".join(f"{name} > 0" for name in warehouse_audits.FOREIGN_KEY_AUDITS)
        ).isEmpty()
        else 1
    )


def report(spark: SparkSession, args: Arguments) -> None:
    """Answer one question from a warehouse or a landing."""
    _write_or_show(QUERY_JOBS[args.name](spark, args.location), args)


def suite(spark: SparkSession, args: Arguments) -> None:
    """Publish the eight standard reports."""
    _write_or_show(suites.run_report_suite(spark, args.warehouse, args.results), args)


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Publish the nine result sets of the management dashboard."""
    _write_or_show(suites.refresh_dashboard(spark, args.warehouse, args.results), args)


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement on published tables."""
    tables = TableSet.open(spark, args.tables)
    tables.register_views(tables.names)
    _write_or_show(spark.sql(args.statement), args)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Merge the files that have arrived in the landing into a streaming job's tables."""
    STREAMING_JOBS[args.name](spark, args.landing, args.tables, args.files_per_batch)


def export(spark: SparkSession, args: Arguments) -> None:
    """Load the twelve tables into the relational warehouse named by the 'warehouse' settings."""
    database = Database.from_settings(spark, "warehouse")
    transfer.export_warehouse(
        args.warehouse, database, args.connections, reset=not args.append
    )


def catalog(spark: SparkSession, args: Arguments) -> None:
    """Copy the twelve tables into a new schema of Spark's catalog."""
    _write_or_show(
        transfer.create_catalog_tables(spark, args.warehouse, args.schema, args.folder),
        args,
    )


def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a published table that many loads have scattered over small files."""
    tables = TableSet.open(spark, args.tables)
    tables.compact(args.table)
    tables.publish()


def rollback(spark: SparkSession, args: Arguments) -> None:
    """Restore the state that was published before the current one."""
    TableSet.open(spark, args.tables).roll_back()


def build_parser() -> argparse.ArgumentParser:
    """All commands with their arguments."""
    root = argparse.ArgumentParser(prog="reelmart", description=__doc__)
    root.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    root.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )
    commands = root.add_subparsers(required=True, metavar="command")
    switch = argparse.BooleanOptionalAction

    def command(
        run: Callable[[SparkSession, Arguments], int | None], *positional: str
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        for name in positional:
            own.add_argument(name)
        return own

    command(land, "landing").add_argument("--connections", type=int, default=8)
    building = command(build, "landing", "warehouse")
    building.add_argument(
        "--strict",
        action="store_true",
        help="refuse the load if a rental cannot be loaded",
    )
    for loading in (building, command(update, "landing", "warehouse")):
        loading.add_argument(
            "--first-day", type=date.fromisoformat, help="the calendar's first day"
        )
        loading.add_argument(
            "--last-day", type=date.fromisoformat, help="the calendar's last day"
        )
        loading.add_argument(
            "--day-rule",
            choices=DAY_COUNT_RULES,
            help="count 24-hour periods or midnights",
        )
        loading.add_argument(
            "--historic-customers",
            action=switch,
            help="key facts to the version of their day",
        )
        loading.add_argument(
            "--cleanse",
            action=switch,
            help="enforce the quality rules, in later loads too",
        )
    command(reconcile, "landing", "warehouse")
    command(audit, "warehouse")
    command(report, "location").add_argument(
        "name", choices=QUERY_JOBS, metavar="name", help=", ".join(QUERY_JOBS)
    )
    command(suite, "warehouse", "results")
    command(dashboard, "warehouse", "results")
    command(sql, "tables", "statement")
    streaming = command(stream, "landing", "tables")
    streaming.add_argument("name", choices=STREAMING_JOBS)
    streaming.add_argument("--files-per-batch", type=int)
    exporting = command(export, "warehouse")
    exporting.add_argument("--connections", type=int, default=8)
    exporting.add_argument(
        "--append", action="store_true", help="keep the rows that the database has"
    )
    command(catalog, "warehouse", "schema", "folder")
    command(compact, "tables", "table")
    command(rollback, "tables")
    return root


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    return args.run(spark or build_session(), args) or 0


def _resolve_settings(spark: SparkSession, args: Arguments) -> Settings:
    """The warehouse's stored settings, changed by those that are given."""
    stored = Settings.from_properties(TableSet.open(spark, args.warehouse).properties)
    days = {
        name: day for name in ("first_day", "last_day") if (day := getattr(args, name))
    }
    given = {
        name: getattr(args, name)
        for name in ("day_rule", "historic_customers", "cleanse")
    }
    choices = {name: choice for name, choice in given.items() if choice is not None}
    return replace(stored, calendar=replace(stored.calendar, **days), **choices)


def _write_or_show(rows: DataFrame, args: Arguments) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=False)
