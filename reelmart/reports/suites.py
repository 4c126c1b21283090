"""Run multiple reports against one warehouse snapshot and publish the results atomically."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.files import ScratchSpace
from reelmart.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from reelmart.loads.refresh import get_loaded_tables
from reelmart.operators.summaries import union_with_label
from reelmart.plans.model import STAR_TABLE_NAMES
from reelmart.plans.star import StarSchema, StoredStar
from reelmart.reports import measures as m
from reelmart.reports import standard
from reelmart.session import run_together
from reelmart.sources.tables import TableSet


@dataclass(frozen=True)
class Report:
    """A report function and the measure that is summed for its control total."""

    run: Callable[[SparkSession, StarSchema], DataFrame]
    measure: str | None
    needs_single_facts: bool = False


class AggregatedStarSchema(StoredStar):
    """A star schema with each fact table pre-aggregated in one pass by all standard report keys except customer.

    Each aggregated row carries its group's earliest payment date in the month, or its latest return date.
    """

    def __init__(self, tables: TableSet, scratch: ScratchSpace) -> None:
        super().__init__(tables)
        rentals = tables["fact_rental"].groupBy(
            "film_key", "store_key", "is_late_return"
        )
        payments = tables["fact_payment"].groupBy(
            "film_key", "store_key", "staff_key", "month_key"
        )
        aggregates = {
            "fact_rental": rentals.agg(
                *m.roll_up_counts(
                    "rental_count", "rental_duration_days", "days_overdue"
                ),
                F.max("return_date_actual").alias("return_date_actual"),
            ),
            "fact_payment": payments.agg(
                *m.roll_up_counts("payment_count", "payment_amount"),
                F.min("payment_date_key").alias("payment_date_key"),
            ),
        }
        materialized = run_together(
            tables.spark, (partial(scratch.keep, df) for df in aggregates.values())
        )
        self._sums = dict(zip(aggregates, materialized, strict=True))

    def __getitem__(self, name: str) -> DataFrame:
        return self._sums[name] if name in self._sums else super().__getitem__(name)


STANDARD_REPORTS = {
    "monthly_revenue": Report(standard.monthly_revenue, "total_revenue"),
    "top_films_by_rentals": Report(standard.top_films_by_rentals, "total_rentals"),
    "top_films_by_revenue": Report(standard.top_films_by_revenue, "total_revenue"),
    "revenue_by_category": Report(standard.revenue_by_category, "total_revenue"),
    "store_performance": Report(standard.store_performance, "total_revenue"),
    "top_customers": Report(
        standard.top_customers, "total_spent", needs_single_facts=True
    ),
    "staff_performance": Report(standard.staff_performance, "total_revenue"),
    "late_returns_by_category": Report(
        standard.late_returns_by_category, "total_rentals"
    ),
}

DASHBOARD_RESULTS = {
    "kpis": Report(standard.kpis, "total_revenue"),
    **{
        name: report
        for name, report in STANDARD_REPORTS.items()
        if name not in ("top_films_by_revenue", "staff_performance")
    },
    "rental_duration_by_category": Report(
        standard.rental_duration_by_category, "total_rentals"
    ),
    "dw_counts": Report(standard.table_sizes, None, needs_single_facts=True),
}


def publish_reports(
    warehouse: TableSet,
    reports: Mapping[str, Report],
    output: str | None,
    label_column: str,
) -> DataFrame:
    """Publish each report as a table of the same name. If any report fails, raise the error and publish nothing.

    Returns each report's ``row_count`` and ``control_total``, computed from the published tables.
    """
    spark = warehouse.spark
    results = TableSet.open(warehouse.spark, output)

    def write_report(name: str, star: StarSchema) -> None:
        results.write(name, reports[name].run(spark, star))

    def write_reports(row_level: bool) -> None:
        names = [
            name
            for name, report in reports.items()
            if report.needs_single_facts == row_level
        ]
        with ScratchSpace(spark) as scratch:
            star = (
                StoredStar(warehouse)
                if row_level or len(names) < 2
                else AggregatedStarSchema(warehouse, scratch)
            )
            run_together(spark, (partial(write_report, name, star) for name in names))

    run_together(
        spark, (partial(write_reports, row_level) for row_level in (True, False))
    )
    results.properties.update(
        warehouse=warehouse.root, warehouse_version=str(warehouse.version)
    )
    results.publish()

    summaries = {}
    for name, report in reports.items():
        control_total = (
            sum_money(report.measure)
            if report.measure
            else F.lit(None).cast(MONEY_TOTAL_TYPE)
        )
        summaries[name] = results[name].agg(
            F.count("*").alias("row_count"), control_total.alias("control_total")
        )
    return union_with_label(label_column, summaries)


def run_report_suite(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    only: Collection[str] = (),
) -> DataFrame:
    """Run the eight standard reports, or the subset in ``only``, and register the warehouse tables as SQL views.

    ``location`` is a published warehouse, or a landing zone that is first loaded into a temporary warehouse.
    """
    reports = {name: STANDARD_REPORTS[name] for name in only or STANDARD_REPORTS}
    warehouse = get_loaded_tables(
        spark, location, set(STAR_TABLE_NAMES) - {"dim_actor", "bridge_film_actor"}
    )
    warehouse.register_views(STAR_TABLE_NAMES)
    return publish_reports(warehouse, reports, output, "report_name")


def refresh_dashboard(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Publish the management dashboard's nine result sets from a single warehouse snapshot.

    ``location`` is a published warehouse, or a landing zone that is first loaded into a temporary warehouse.
    """
    return publish_reports(
        get_loaded_tables(spark, location, STAR_TABLE_NAMES),
        DASHBOARD_RESULTS,
        output,
        "result_name",
    )
