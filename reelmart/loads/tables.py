"""Jobs that load individual warehouse tables.

Each job overwrites its table and returns the stored rows, even if a missing required key prevented them
from being published. A dimension's surrogate key map is published alongside it as ``key_map_<dimension>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.loads.refresh import FACT_TABLES, refresh_tables
from reelmart.operators.joins import lookup_join
from reelmart.operators.summaries import drill_across, union_with_label
from reelmart.plans.model import DATE_KEY_COLUMNS, TABLES
from reelmart.reports import measures as m
from reelmart.sources.landing import Sources


def _load_table(
    name: str, spark: SparkSession, source: Sources | str, warehouse: str | None
) -> DataFrame:
    return TABLES[name].public(
        refresh_tables(spark, source, [name], warehouse).tables[name]
    )


def load_dim_location(
    spark: SparkSession, source: Sources | str, warehouse: str | None = None
) -> DataFrame:
    """Load one row per distinct location from the addresses with a known city and country."""
    return _load_table("dim_location", spark, source, warehouse)


def load_dim_language(
    spark: SparkSession, source: Sources | str, warehouse: str | None = None
) -> DataFrame:
    """Load one row per language, with its name trimmed."""
    return _load_table("dim_language", spark, source, warehouse)


def load_dim_category(
    spark: SparkSession, source: Sources | str, warehouse: str | None = None
) -> DataFrame:
    """Load one row per category, plus a final ``Uncategorized`` row for films without a category."""
    return _load_table("dim_category", spark, source, warehouse)


def load_dim_actor(
    spark: SparkSession, source: Sources | str, warehouse: str | None = None
) -> DataFrame:
    """Load one row per actor, with the full name."""
    return _load_table("dim_actor", spark, source, warehouse)


def load_dim_film(
    spark: SparkSession, source: Sources | str, warehouse: str | None = None
) -> DataFrame:
    """Load one row per film, with its languages and primary category. An unknown language blocks publishing."""
    return _load_table("dim_film", spark, source, warehouse)


def load_bridge_film_actor(
    spark: SparkSession, source: Sources | str, warehouse: str | None = None
) -> DataFrame:
    """Load one row per distinct film-actor pair. An unknown film or actor blocks publishing."""
    return _load_table("bridge_film_actor", spark, source, warehouse)


def load_bridge_film_category(
    spark: SparkSession, source: Sources | str, warehouse: str | None = None
) -> DataFrame:
    """Load every known category of each film, flagging the one used in ``dim_film`` as primary."""
    return _load_table("bridge_film_category", spark, source, warehouse)


def load_dim_store(
    spark: SparkSession, source: Sources | str, warehouse: str | None = None
) -> DataFrame:
    """Load one row per store, with its location and manager. An unknown location blocks publishing."""
    return _load_table("dim_store", spark, source, warehouse)


def load_dim_staff(
    spark: SparkSession, source: Sources | str, warehouse: str | None = None
) -> DataFrame:
    """Load one row per staff member, with their home store. An unknown store blocks publishing."""
    return _load_table("dim_staff", spark, source, warehouse)


def load_dim_customer(
    spark: SparkSession, source: Sources | str, warehouse: str | None = None
) -> DataFrame:
    """Load the current version of each customer, with their location. An unknown location blocks publishing.

    If this drops older versions, customer surrogate keys are reassigned and existing facts are rekeyed to match.
    """
    return _load_table("dim_customer", spark, source, warehouse)


def load_fact_rental(
    spark: SparkSession, source: Sources | str, warehouse: str | None = None
) -> DataFrame:
    """Load one row per valid rental, with duration and lateness. Invalid rows go to ``rejected_rental``."""
    return _load_table("fact_rental", spark, source, warehouse)


def load_fact_payment(
    spark: SparkSession, source: Sources | str, warehouse: str | None = None
) -> DataFrame:
    """Load one row per valid payment, with its rental's film and store. Invalid rows go to ``rejected_payment``."""
    return _load_table("fact_payment", spark, source, warehouse)


def load_historic_facts(
    spark: SparkSession, source: Sources | str, warehouse: str | None = None
) -> DataFrame:
    """Load the full customer history and both fact tables, keying each fact to the version in effect on its date.

    As-of reports then need only the warehouse. Returns each customer version with its country and fact totals.
    """
    table_names = ["dim_location", "dim_customer", *FACT_TABLES]
    tables = refresh_tables(
        spark, source, table_names, warehouse, historic_customers=True
    ).tables
    countries_df = tables["dim_location"].select("location_key", "country")
    versions_df = drill_across(
        lookup_join(
            tables["dim_customer"],
            countries_df,
            "location_key",
            spread_by="customer_key",
        ),
        "customer_key",
        tables["fact_rental"].groupBy("customer_key").agg(m.rentals()),
        tables["fact_payment"]
        .groupBy("customer_key")
        .agg(m.payments("total_payments"), m.sum_revenue()),
    )
    total_columns = "total_rentals", "total_payments", "total_revenue"
    return versions_df.select(
        "customer_id", "eff_start_date", "eff_end_date", "country", *total_columns
    )


def clustered_fact_write(
    spark: SparkSession, source: Sources | str, warehouse: str | None = None
) -> DataFrame:
    """Write both fact tables partitioned by month and sorted by customer, and return per-partition statistics.

    This layout takes the place of database indexes: a filter on ``month_key`` prunes to one partition, and a
    filter on ``customer_key`` reads only the files and pages that contain that customer.
    """
    tables = refresh_tables(spark, source, FACT_TABLES, warehouse).tables

    def summarize_partitions(name: str) -> DataFrame:
        first_date_key = F.min(DATE_KEY_COLUMNS[name]).alias("first_date_key")
        last_date_key = F.max(DATE_KEY_COLUMNS[name]).alias("last_date_key")
        return (
            tables[name]
            .groupBy("month_key")
            .agg(F.count("*").alias("row_count"), first_date_key, last_date_key)
        )

    return union_with_label(
        "table_name", {name: summarize_partitions(name) for name in FACT_TABLES}
    )
