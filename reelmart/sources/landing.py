"""Operational source tables in the landing zone, each stored as a ``src_<table>.parquet`` file or directory.

A full database snapshot is instead published as one table set under ``_snapshot``, so it becomes visible atomically.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import timestamp_literal
from reelmart.functions.numbers import MONEY_TYPE
from reelmart.operators.dedup import get_latest_rows
from reelmart.session import run_together
from reelmart.sources.tables import TableSet

ID_TYPE = "bigint"
TIMESTAMP_TYPE = "timestamp_ntz"
SNAPSHOT_COLUMN = "_snapshot"

SOURCE_COLUMNS = {
    "lookup": {
        "lookup_id": ID_TYPE,
        "kind": "string",
        "lookup_name": "string",
        "country_id": ID_TYPE,
    },
    "address": {
        "address_id": ID_TYPE,
        "address": "string",
        "address2": "string",
        "district": "string",
        "city_id": ID_TYPE,
        "postal_code": "string",
        "phone": "string",
        "last_update": TIMESTAMP_TYPE,
    },
    "actor": {
        "actor_id": ID_TYPE,
        "first_name": "string",
        "last_name": "string",
        "last_update": TIMESTAMP_TYPE,
    },
    "film": {
        "film_id": ID_TYPE,
        "title": "string",
        "description": "string",
        "release_year": "int",
        "language_id": ID_TYPE,
        "original_language_id": ID_TYPE,
        "rental_duration": "int",
        "rental_rate": MONEY_TYPE,
        "length": "int",
        "replacement_cost": MONEY_TYPE,
        "rating": "string",
        "special_features": "string",
        "last_update": TIMESTAMP_TYPE,
    },
    "film_category": {"film_id": ID_TYPE, "category_id": ID_TYPE},
    "film_actor": {"film_id": ID_TYPE, "actor_id": ID_TYPE},
    "store": {
        "store_id": ID_TYPE,
        "address_id": ID_TYPE,
        "manager_staff_id": ID_TYPE,
        "last_update": TIMESTAMP_TYPE,
    },
    "staff": {
        "staff_id": ID_TYPE,
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "store_id": ID_TYPE,
        "active": "boolean",
        "last_update": TIMESTAMP_TYPE,
    },
    "customer": {
        "customer_id": ID_TYPE,
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "address_id": ID_TYPE,
        "active": "boolean",
        "create_date": TIMESTAMP_TYPE,
        "last_update": TIMESTAMP_TYPE,
    },
    "inventory": {
        "inventory_id": ID_TYPE,
        "film_id": ID_TYPE,
        "store_id": ID_TYPE,
        "last_update": TIMESTAMP_TYPE,
    },
    "rental": {
        "rental_id": ID_TYPE,
        "rental_date": TIMESTAMP_TYPE,
        "return_date": TIMESTAMP_TYPE,
        "customer_id": ID_TYPE,
        "staff_id": ID_TYPE,
        "inventory_id": ID_TYPE,
        "last_update": TIMESTAMP_TYPE,
    },
    "payment": {
        "payment_id": ID_TYPE,
        "payment_date": TIMESTAMP_TYPE,
        "customer_id": ID_TYPE,
        "staff_id": ID_TYPE,
        "rental_id": ID_TYPE,
        "amount": MONEY_TYPE,
        "last_update": TIMESTAMP_TYPE,
    },
}

# The four code tables that are combined in the lookup table.
LOOKUP_KINDS = ("country", "city", "language", "category")
# Tables that can have multiple rows per id (older versions or duplicates). Ids are unique in all other tables.
TABLES_WITH_DUPLICATES = ("customer", "rental", "payment")
# Tables with a last_update timestamp, which allows incremental extraction.
TABLES_WITH_LAST_UPDATE = tuple(
    table for table, columns in SOURCE_COLUMNS.items() if "last_update" in columns
)


def landed_name(table: str) -> str:
    """Return the name used for a source table in the landing zone and in reports."""
    return f"src_{table}"


def get_source_schema(table: str) -> str:
    """Return the declared schema of a source table as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SOURCE_COLUMNS[table].items()
    )


def deduplicate_by_id(table: str, df: DataFrame) -> DataFrame:
    """Deduplicate a source table, keeping the latest row for each id.

    Customers and rentals have one row per version. Payments are immutable but may be duplicated.
    """
    if table == "payment":
        return df.dropDuplicates(["payment_id"])
    return (
        get_latest_rows(df, [f"{table}_id"], "last_update")
        if table in TABLES_WITH_DUPLICATES
        else df
    )


def filter_by_stored_time(
    df: DataFrame, since: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Return rows with ``last_update`` between ``since`` (inclusive) and ``before`` (exclusive)."""
    if since is not None:
        df = df.filter(F.col("last_update") >= timestamp_literal(since))
    if before is not None:
        df = df.filter(F.col("last_update") < timestamp_literal(before))
    return df


class Sources:
    """Source tables by name, opened lazily on first access."""

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[str], DataFrame],
        current: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self._read = cache(read)
        self._current = current or {}

    @classmethod
    def open(
        cls, spark: SparkSession, source: Sources | str, verify: bool = False
    ) -> Sources:
        """Open the tables in a landing directory using their declared schemas.

        Spark reads missing columns as null. With ``verify``, they raise an error instead, and the files of all
        tables are listed eagerly, so files that arrive during a load are deferred to the next one.
        """
        if isinstance(source, Sources):
            return source
        snapshot = TableSet.open(spark, f"{source}/{SNAPSHOT_COLUMN}")

        def read_table(table: str) -> DataFrame:
            if landed_name(table) in snapshot:
                return snapshot[landed_name(table)]
            path = f"{source}/{landed_name(table)}.parquet"
            if verify and (
                missing_columns := SOURCE_COLUMNS[table].keys()
                - spark.read.parquet(path).columns
            ):
                raise ValueError(
                    f"{path} lacks the columns {', '.join(sorted(missing_columns))}."
                )
            return spark.read.schema(get_source_schema(table)).parquet(path)

        sources = cls(spark, read_table)
        if verify:
            run_together(
                spark, (partial(sources.__getitem__, table) for table in SOURCE_COLUMNS)
            )
        return sources

    def __getitem__(self, table: str) -> DataFrame:
        """Return all landed rows of a table, including duplicates and older versions."""
        return self._read(table)

    def current(self, table: str) -> DataFrame:
        """Return the latest row for each id."""
        return (
            self._current[table]
            if table in self._current
            else deduplicate_by_id(table, self[table])
        )

    def with_current(self, **tables: DataFrame) -> Sources:
        """Return a copy that uses the given materialized DataFrames as the results of :meth:`current`."""
        return Sources(self.spark, self._read, {**self._current, **tables})

    def codes(self, kind: str) -> DataFrame:
        """Return a code table with columns ``<kind>_id`` and ``<kind>_name``, plus ``country_id`` for cities."""
        columns = [
            F.col("lookup_id").alias(f"{kind}_id"),
            F.col("lookup_name").alias(f"{kind}_name"),
        ]
        if kind == "city":
            columns.append(F.col("country_id"))
        return self["lookup"].filter(F.col("kind") == kind).select(*columns)

    def ids(self, table: str) -> DataFrame:
        """Return the distinct ids of a source or code table."""
        if table in self._current:
            return self._current[table].select(f"{table}_id")
        ids_df = (self.codes(table) if table in LOOKUP_KINDS else self[table]).select(
            f"{table}_id"
        )
        return ids_df.distinct() if table in TABLES_WITH_DUPLICATES else ids_df

    def replacing(self, **tables: DataFrame) -> Sources:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Sources(
            self.spark, lambda table: tables[table] if table in tables else self[table]
        )

    def known_before(
        self, cutoff: datetime | None, tables: Iterable[str] = TABLES_WITH_LAST_UPDATE
    ) -> Sources:
        """Return the sources as of ``cutoff``, filtering ``tables`` to rows with an earlier ``last_update``."""
        tables_to_filter = frozenset(tables)
        return Sources(
            self.spark,
            lambda table: (
                filter_by_stored_time(self[table], before=cutoff)
                if table in tables_to_filter
                else self[table]
            ),
        )
