"""Warehouse table definitions: columns, keys, constraints and file layout."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from reelmart.functions.numbers import MONEY_TYPE
from reelmart.operators.constraints import (
    Constraint,
    ForeignKey,
    Unique,
    max_magnitude,
    max_width,
    not_null,
)
from reelmart.sources.landing import ID_TYPE, TIMESTAMP_TYPE
from reelmart.sources.tables import TableLayout


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` and ``limit`` are audited, never enforced by truncating values.

    A ``support`` column is stored for internal jobs and excluded from the public schema.
    """

    name: str
    type: str
    optional: bool = False
    parent: str | None = None
    width: int | None = None
    limit: Decimal | None = None
    support: bool = False


@dataclass(frozen=True)
class Table:
    """A warehouse table definition."""

    name: str
    primary_key: Sequence[str]
    fields: Sequence[Field]
    layout: TableLayout = TableLayout()

    def field(self, name: str) -> Field:
        """Return the field with the given name."""
        return next(field for field in self.fields if field.name == name)

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select, order and cast columns to match the table schema, then append ``extra_columns``."""
        return df.selectExpr(
            *(
                f"CAST({field.name} AS {field.type}) AS {field.name}"
                for field in self.fields
            ),
            *extra_columns,
        )

    def public(self, df: DataFrame) -> DataFrame:
        """Select the public columns, excluding internal support columns."""
        return df.select(*(field.name for field in self.fields if not field.support))

    def required_keys(self) -> list[str]:
        """Return the names of the non-nullable foreign key columns."""
        return [
            field.name for field in self.fields if field.parent and not field.optional
        ]

    def constraints(self) -> list[Constraint]:
        """Return the constraints that a relational warehouse would enforce on this table."""
        constraints: list[Constraint] = [Unique(self.name, self.primary_key)]
        for field in self.fields:
            if not (field.optional or field.support):
                constraints.append(not_null(self.name, field.name))
            if field.parent:
                constraints.append(
                    ForeignKey(
                        self.name,
                        field.name,
                        field.parent,
                        *TABLES[field.parent].primary_key,
                    )
                )
            if field.width:
                constraints.append(max_width(self.name, field.name, field.width))
            if field.limit:
                constraints.append(max_magnitude(self.name, field.name, field.limit))
        return constraints


# Widths and limits below match the column sizes of the relational warehouse that the tables can be exported to.
DIM_DATE = Table(
    "dim_date",
    ["date_key"],
    [
        Field("date_key", "int"),
        Field("full_date", "date"),
        Field("day_of_week", "int"),
        Field("day_name", "string", width=10),
        Field("day_of_month", "int"),
        Field("day_of_year", "int"),
        Field("week_of_year", "int"),
        Field("month_number", "int"),
        Field("month_name", "string", width=10),
        Field("quarter", "int"),
        Field("year", "int"),
        Field("is_weekend", "boolean"),
        Field("is_weekday", "boolean"),
        Field("fiscal_year", "int"),
    ],
)

DIM_LOCATION = Table(
    "dim_location",
    ["location_key"],
    [
        Field("location_key", ID_TYPE),
        Field("address", "string", width=50),
        Field("address2", "string", optional=True, width=50),
        Field("district", "string", optional=True, width=20),
        Field("city", "string", width=50),
        Field("country", "string", width=50),
        Field("postal_code", "string", optional=True, width=10),
        Field("phone", "string", optional=True, width=20),
        Field("first_address_id", ID_TYPE, support=True),
    ],
)

DIM_LANGUAGE = Table(
    "dim_language",
    ["language_key"],
    [
        Field("language_key", ID_TYPE),
        Field("language_id", ID_TYPE),
        Field("language_name", "string", width=20),
    ],
)

DIM_CATEGORY = Table(
    "dim_category",
    ["category_key"],
    [
        Field("category_key", ID_TYPE),
        Field("category_id", ID_TYPE),
        Field("category_name", "string", width=25),
    ],
)

_NAME_FIELDS = [
    Field("first_name", "string", width=45),
    Field("last_name", "string", width=45),
    Field("full_name", "string", width=91),
]

DIM_ACTOR = Table(
    "dim_actor",
    ["actor_key"],
    [Field("actor_key", ID_TYPE), Field("actor_id", ID_TYPE), *_NAME_FIELDS],
)

DIM_FILM = Table(
    "dim_film",
    ["film_key"],
    [
        Field("film_key", ID_TYPE),
        Field("film_id", ID_TYPE),
        Field("title", "string", width=128),
        Field("description", "string", optional=True),
        Field("release_year", "int", optional=True),
        Field("language_key", ID_TYPE, parent="dim_language"),
        Field("original_language_key", ID_TYPE, optional=True),
        Field("rental_duration", "int"),
        Field("rental_rate", MONEY_TYPE, limit=Decimal("99.99")),
        Field("length_minutes", "int", optional=True),
        Field("replacement_cost", MONEY_TYPE, limit=Decimal("999.99")),
        Field("rating", "string", optional=True, width=10),
        Field("special_features", "string", optional=True, width=255),
        Field("category_key", ID_TYPE, parent="dim_category"),
        Field("category_name", "string", width=25),
    ],
)

BRIDGE_FILM_ACTOR = Table(
    "bridge_film_actor",
    ["film_key", "actor_key"],
    [
        Field("film_key", ID_TYPE, parent="dim_film"),
        Field("actor_key", ID_TYPE, parent="dim_actor"),
    ],
)

BRIDGE_FILM_CATEGORY = Table(
    "bridge_film_category",
    ["film_key", "category_key"],
    [
        Field("film_key", ID_TYPE, parent="dim_film"),
        Field("category_key", ID_TYPE, parent="dim_category"),
        Field("is_primary", "boolean"),
    ],
)

DIM_STORE = Table(
    "dim_store",
    ["store_key"],
    [
        Field("store_key", ID_TYPE),
        Field("store_id", ID_TYPE),
        Field("location_key", ID_TYPE, parent="dim_location"),
        Field("manager_name", "string", optional=True, width=91),
    ],
)

DIM_STAFF = Table(
    "dim_staff",
    ["staff_key"],
    [
        Field("staff_key", ID_TYPE),
        Field("staff_id", ID_TYPE),
        *_NAME_FIELDS,
        Field("email", "string", optional=True, width=50),
        Field("store_key", ID_TYPE, parent="dim_store"),
        Field("active", "boolean"),
    ],
)

DIM_CUSTOMER = Table(
    "dim_customer",
    ["customer_key"],
    [
        Field("customer_key", ID_TYPE),
        Field("customer_id", ID_TYPE),
        *_NAME_FIELDS,
        Field("email", "string", optional=True, width=50),
        Field("location_key", ID_TYPE, parent="dim_location"),
        Field("active", "boolean"),
        Field("eff_start_date", "date"),
        Field("eff_end_date", "date", optional=True),
        Field("is_current", "boolean"),
        Field("address_id", ID_TYPE, support=True),
    ],
)

# One row per physical copy. Both fact tables look up their film and store keys here.
FILM_COPY = Table(
    "film_copy",
    ["inventory_id"],
    [
        Field("inventory_id", ID_TYPE),
        Field("film_key", ID_TYPE, optional=True, parent="dim_film"),
        Field("store_key", ID_TYPE, optional=True, parent="dim_store"),
        Field("expected_duration_days", "int", optional=True),
    ],
)

# Facts store customer_id alongside the version-specific surrogate key, so per-customer queries need no join.
_FACT_SUPPORT_FIELDS = [
    Field("customer_id", ID_TYPE, support=True),
    Field("month_key", "int", support=True),
]

FACT_RENTAL = Table(
    "fact_rental",
    ["rental_id"],
    [
        Field("rental_id", ID_TYPE),
        Field("rental_date_key", "int", parent="dim_date"),
        Field("return_date_key", "int", optional=True, parent="dim_date"),
        Field("customer_key", ID_TYPE, parent="dim_customer"),
        Field("film_key", ID_TYPE, parent="dim_film"),
        Field("store_key", ID_TYPE, parent="dim_store"),
        Field("staff_key", ID_TYPE, parent="dim_staff"),
        Field("inventory_id", ID_TYPE),
        Field("rental_duration_days", "int", optional=True),
        Field("expected_duration_days", "int"),
        Field("is_late_return", "boolean", optional=True),
        Field("days_overdue", "int", optional=True),
        Field("rental_count", "int"),
        Field("rental_date_actual", TIMESTAMP_TYPE),
        Field("return_date_actual", TIMESTAMP_TYPE, optional=True),
        *_FACT_SUPPORT_FIELDS,
    ],
    TableLayout(partition_by=["month_key"], cluster_by=["customer_key", "rental_id"]),
)

FACT_PAYMENT = Table(
    "fact_payment",
    ["payment_id"],
    [
        Field("payment_id", ID_TYPE),
        Field("payment_date_key", "int", parent="dim_date"),
        Field("customer_key", ID_TYPE, parent="dim_customer"),
        Field("staff_key", ID_TYPE, parent="dim_staff"),
        Field("store_key", ID_TYPE, parent="dim_store"),
        Field("rental_id", ID_TYPE, optional=True),
        Field("film_key", ID_TYPE, parent="dim_film"),
        Field("payment_amount", MONEY_TYPE, limit=Decimal("999.99")),
        Field("payment_count", "int"),
        Field("payment_date_actual", TIMESTAMP_TYPE),
        *_FACT_SUPPORT_FIELDS,
    ],
    TableLayout(partition_by=["month_key"], cluster_by=["customer_key", "payment_id"]),
)

# The twelve star schema tables in dependency order: referenced tables come first.
STAR_TABLES = (
    DIM_DATE,
    DIM_LOCATION,
    DIM_LANGUAGE,
    DIM_CATEGORY,
    DIM_ACTOR,
    DIM_FILM,
    BRIDGE_FILM_ACTOR,
    DIM_STORE,
    DIM_STAFF,
    DIM_CUSTOMER,
    FACT_RENTAL,
    FACT_PAYMENT,
)

# The main date key column of the date dimension and of each fact table.
DATE_KEY_COLUMNS = {
    DIM_DATE.name: "date_key",
    FACT_RENTAL.name: "rental_date_key",
    FACT_PAYMENT.name: "payment_date_key",
}

STAR_TABLE_NAMES = tuple(table.name for table in STAR_TABLES)

TABLES = {
    table.name: table for table in (*STAR_TABLES, BRIDGE_FILM_CATEGORY, FILM_COPY)
}
