"""Full refresh: rebuild warehouse tables from the whole source, validate them, and publish them atomically."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.loads.dimensions import add_locations, extend_key_map
from reelmart.loads.extract import advance_marks, note_place_names
from reelmart.loads.facts import (
    count_facts,
    quarantine_table,
    build_quarantine_rows,
    write_facts,
)
from reelmart.loads.history import (
    CUSTOMER_LAYOUT,
    CUSTOMER_STATES,
    upsert_customer_versions,
)
from reelmart.loads.run_reports import publish_run_report, write_run_report
from reelmart.operators.constraints import (
    Check,
    Constraint,
    ForeignKey,
    Unique,
    audit_constraints,
    not_null,
)
from reelmart.operators.dedup import get_latest_full_rows, deduplicate_by_key
from reelmart.operators.joins import fits_broadcast
from reelmart.operators.rules import (
    REJECT_RULE_COLUMN,
    Rule,
    filter_accepted,
    apply_rules,
)
from reelmart.operators.summaries import count_table_rows
from reelmart.plans import dimensions, facts, members
from reelmart.plans.keys import SurrogateKeyMaps, key_map_table, get_member_ids
from reelmart.plans.model import (
    BRIDGE_FILM_ACTOR,
    DIM_CUSTOMER,
    FACT_PAYMENT,
    FACT_RENTAL,
    STAR_TABLE_NAMES,
    TABLES,
)
from reelmart.plans.settings import Settings
from reelmart.quality.cleansing import clean_dimension_sources
from reelmart.session import run_together
from reelmart.sources.landing import TABLES_WITH_LAST_UPDATE, Sources
from reelmart.sources.tables import TableSet, get_latest_version

log = logging.getLogger(__name__)

FACT_TABLES = ("fact_rental", "fact_payment")
# Maps each table to the dimensions whose surrogate keys it contains.
KEY_MAPS = {
    "dim_date": (),
    "dim_location": ("location",),
    "dim_language": ("language",),
    "dim_category": ("category",),
    "dim_actor": ("actor",),
    "dim_film": ("film", "language", "category"),
    "dim_store": ("store", "location"),
    "dim_staff": ("staff", "store"),
    "dim_customer": ("customer", "location"),
    "film_copy": ("film", "store"),
    "bridge_film_actor": ("film", "actor"),
    "bridge_film_category": ("film", "category"),
    "fact_rental": ("customer", "staff", "film", "store"),
    "fact_payment": ("customer", "staff", "film", "store"),
}


@dataclass(frozen=True)
class LoadResult:
    """A load's tables (readable even if unpublished), its constraint violations, and whether it was published."""

    tables: TableSet
    faults: Sequence[str]
    published: bool


@dataclass(frozen=True)
class TableRefresher:
    """Rebuilds and overwrites whole tables in ``tables``.

    With ``keep_unloadable``, invalid facts are loaded, null keys included, instead of being quarantined, so that
    an audit can detect them.
    """

    sources: Sources
    tables: TableSet
    settings: Settings = Settings()
    keep_unloadable: bool = False

    def write(self, names: Collection[str]) -> None:
        """Write the named tables without publishing: first the key maps, then the tables in parallel."""
        spark, names = self.tables.spark, set(names)
        requested_facts = names.intersection(FACT_TABLES)
        if requested_facts:
            names.add("film_copy")
        required_dimensions = {
            dimension for name in names for dimension in KEY_MAPS[name]
        }
        retained_tables = {
            name for name in KEY_MAPS if name in self.tables and name not in names
        }
        key_map_tasks = {
            dimension: partial(self._number, dimension, retained_tables)
            for dimension in sorted(required_dimensions)
        }
        stale_facts = set()
        if DIM_CUSTOMER.name in names:
            stale_facts = (
                retained_tables.intersection(FACT_TABLES)
                if self._versions_change()
                else set()
            )
            key_map_tasks["customer"] = partial(
                self._restart_customers, retained_tables - stale_facts
            )
        run_together(spark, key_map_tasks.values())

        write_tasks = {
            name: partial(self._write_dimension, name)
            for name in dimensions.DIMENSION_BUILDERS
        }
        write_tasks |= {
            "dim_date": self._write_calendar,
            BRIDGE_FILM_ACTOR.name: self._write_cast,
        }
        write_tasks[DIM_CUSTOMER.name] = self._write_customers
        # Facts depend only on the key maps and these lookup tables, so they do not wait for the other tables.
        lookup_tables = (
            {"film_copy", DIM_CUSTOMER.name}
            if self.settings.historic_customers
            else {"film_copy"}
        )

        def write_facts_after_lookups() -> None:
            run_together(spark, (write_tasks[name] for name in names & lookup_tables))
            run_together(spark, (partial(self._repoint, name) for name in stale_facts))
            self.write_facts(requested_facts)

        independent_tasks = (
            task for name, task in write_tasks.items() if name in names - lookup_tables
        )
        run_together(spark, [write_facts_after_lookups, *independent_tasks])
        self.tables.properties.update(self.settings.to_properties())

    def write_facts(self, names: Collection[str]) -> None:
        """Write the named fact tables and their quarantine tables, using the stored surrogate keys.

        Payments need the film copy from each rental's latest record. If rentals are written too, it is read from
        that output instead of the source.
        """
        if not names:
            return
        resolver = facts.FactKeyResolver.over_tables(self.tables, self.settings)
        if FACT_RENTAL.name not in names:
            self._write_payments(
                resolver,
                self._single_payments(),
                resolver.rented_copies(self.sources["rental"]),
            )
        elif FACT_PAYMENT.name not in names:
            self._write_rentals(resolver)
        else:
            prerequisite_tasks = [
                self._single_payments,
                partial(self._write_rentals, resolver),
            ]
            payments_df, _ = run_together(self.tables.spark, prerequisite_tasks)
            self._write_payments(resolver, payments_df, self._written_copies(resolver))

    def _write_rentals(self, resolver: facts.FactKeyResolver) -> None:
        raw_df = self.sources["rental"]
        add_measures = partial(facts.with_rental_measures, settings=self.settings)
        resolved_df = resolver.rentals(
            get_latest_full_rows(raw_df, ["rental_id"], "last_update"), raw_df
        )
        checked_df = self._judge(
            resolved_df, facts.rental_rules(self.settings.calendar)
        )
        write_facts(self.tables, FACT_RENTAL, "rental", checked_df, add_measures)

    def _written_copies(self, resolver: facts.FactKeyResolver) -> DataFrame:
        """Return the film and store keys of every rental that was just loaded or quarantined."""
        loaded_df = self.tables[FACT_RENTAL.name]
        quarantined_df = self.tables[quarantine_table("rental")]
        loaded_keys_df = loaded_df.select(
            "rental_id", F.lit(True).alias("copy_known"), "film_key", "store_key"
        )
        return loaded_keys_df.unionByName(
            resolver.with_copies(quarantined_df, quarantined_df).select(
                *loaded_keys_df.columns
            )
        )

    def _single_payments(self) -> DataFrame:
        if fits_broadcast(self.sources["payment"]):
            return self.sources.current("payment")
        return deduplicate_by_key(
            self.sources["payment"], "payment_id", self.tables.stage
        )

    def _write_payments(
        self,
        resolver: facts.FactKeyResolver,
        payments_df: DataFrame,
        rented_copies_df: DataFrame,
    ) -> None:
        raw_df = self.sources["payment"]
        add_measures = partial(facts.with_payment_measures, settings=self.settings)
        checked_df = self._judge(
            resolver.payments(payments_df, raw_df, rented_copies_df),
            facts.payment_rules(self.settings),
        )
        write_facts(self.tables, FACT_PAYMENT, "payment", checked_df, add_measures)

    def _versions_change(self) -> bool:
        """Return whether reloading customers adds or drops versions, which invalidates their surrogate keys."""
        dimension_exists = DIM_CUSTOMER.name in self.tables
        return self.settings.historic_customers or (
            dimension_exists
            and not self.tables[DIM_CUSTOMER.name].filter("NOT is_current").isEmpty()
        )

    def _restart_customers(self, retained_tables: Collection[str]) -> None:
        """Reset customer history. Without versioning, store the latest states and reuse them for keys and rows."""
        if self.settings.historic_customers:
            self.tables.drop(
                CUSTOMER_STATES, DIM_CUSTOMER.name, key_map_table("customer")
            )
        else:
            self.tables.write(
                CUSTOMER_STATES, self.sources.current("customer"), CUSTOMER_LAYOUT
            )
            self._from_states()._number("customer", retained_tables)

    def _write_customers(self) -> None:
        if self.settings.historic_customers:
            upsert_customer_versions(self.tables, self.sources["customer"])
        else:
            self._from_states()._write_dimension(DIM_CUSTOMER.name)

    def _from_states(self) -> TableRefresher:
        return replace(
            self,
            sources=self.sources.with_current(customer=self.tables[CUSTOMER_STATES]),
        )

    def _repoint(self, name: str) -> None:
        """Rewrite an existing fact table with the new customer surrogate keys."""
        fact_table = TABLES[name]
        existing_df = self.tables[name]
        resolver = facts.FactKeyResolver.over_tables(self.tables, self.settings)
        fact_type = name.removeprefix("fact_")
        rekeyed_df = resolver.with_customers(
            fact_type,
            existing_df.drop("customer_key"),
            f"{fact_type}_date_actual",
            existing_df,
        )
        self.tables.write(name, fact_table.conform(rekeyed_df), fact_table.layout)

    def _number(self, dimension: str, retained_tables: Collection[str]) -> None:
        """Update a dimension's key map without breaking references from tables that are not being refreshed.

        If the dimension itself is retained, its map is unchanged. If only tables that reference it are retained,
        existing keys are preserved and new members get the next ones. Otherwise all keys are reassigned.
        """
        if f"dim_{dimension}" in retained_tables:
            return
        if not any(dimension in KEY_MAPS[name] for name in retained_tables):
            self.tables.drop(key_map_table(dimension), f"dim_{dimension}")
        if dimension == "location":
            add_locations(self.tables, members.addresses(self.sources))
        else:
            extend_key_map(
                self.tables, dimension, get_member_ids(self.sources, dimension)
            )

    def _write_calendar(self) -> None:
        stored_calendar = Settings.from_properties(self.tables.properties).calendar
        if "dim_date" not in self.tables or stored_calendar != self.settings.calendar:
            self.tables.write(
                "dim_date", self.settings.calendar.dimension(self.tables.spark)
            )

    def _write_dimension(self, name: str) -> None:
        self.tables.write(
            name,
            TABLES[name].conform(
                dimensions.DIMENSION_BUILDERS[name](
                    self.sources, SurrogateKeyMaps(self.tables)
                )
            ),
        )

    def _write_cast(self) -> None:
        film_actors_df = dimensions.film_actors(
            self.sources, SurrogateKeyMaps(self.tables)
        )
        checked_df = self.tables.stage(
            apply_rules(film_actors_df, dimensions.CAST_RULES)
        )
        self.tables.write(
            BRIDGE_FILM_ACTOR.name,
            BRIDGE_FILM_ACTOR.conform(filter_accepted(checked_df)),
        )
        self.tables.write(
            quarantine_table("film_actor"),
            build_quarantine_rows("film_actor", checked_df),
        )

    def _judge(self, resolved_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        if self.keep_unloadable:
            return resolved_df.withColumn(
                REJECT_RULE_COLUMN, F.lit(None).cast("string")
            )
        return apply_rules(resolved_df, rules)


def missing_keys(
    tables: TableSet, names: Collection[str], strict: bool = False
) -> list[str]:
    """Return a message for each key constraint that the named dimension and bridge tables violate.

    Also reports orphaned foreign keys in other stored tables that reference the named ones and, if ``strict``,
    quarantined rentals.
    """
    constraints: list[Constraint] = [
        not_null(name, key)
        for name in names
        if name not in FACT_TABLES
        for key in TABLES[name].required_keys()
    ]
    for retained_table in (
        table for name, table in TABLES.items() if name in tables and name not in names
    ):
        for field in (
            field for field in retained_table.fields if field.parent in names
        ):
            constraints.append(
                ForeignKey(
                    retained_table.name,
                    field.name,
                    field.parent,
                    *TABLES[field.parent].primary_key,
                )
            )
            constraints += (
                [] if field.optional else [not_null(retained_table.name, field.name)]
            )
    if "dim_location" in names:
        location_key_map = key_map_table("location")
        constraints += [
            not_null(location_key_map, "location_key"),
            Unique(location_key_map, ["address_id"]),
        ]
    if "bridge_film_actor" in names:
        constraints.append(
            Check(
                quarantine_table("film_actor"),
                "film_id, actor_id",
                "unresolved",
                "true",
            )
        )
    if strict:
        constraints.append(
            Check(quarantine_table("rental"), "rental_id", "unloadable", "true")
        )
    if not constraints:
        return []
    audit_results = sorted(audit_constraints(tables.__getitem__, constraints).collect())
    return [
        f"{table}.{column} ({rule}): {count} rows"
        for table, column, rule, count in audit_results
        if count
    ]


def log_rejects(tables: TableSet) -> None:
    """Log a warning with the row count of each non-empty rental or payment quarantine table."""
    for table in map(quarantine_table, ("rental", "payment")):
        if table in tables and (count := tables[table].count()):
            log.warning(
                "%d rows could not be loaded; see %s in %s", count, table, tables.root
            )


def finalize_load(
    tables: TableSet,
    violations: Sequence[str],
    report: TableSet | None = None,
    force: bool = False,
) -> LoadResult:
    """Publish the report, then the load. Unless forced, a load with violations is rejected and kept for inspection."""
    should_publish = force or not violations
    if report is not None:
        publish_run_report(
            report, violations, tables.version + 1 if should_publish else None
        )
    if violations:
        log.warning(
            "%s %s: %s",
            "Missing keys in" if should_publish else "Refused to publish",
            tables.root,
            "; ".join(violations),
        )
    if should_publish:
        tables.publish()
    else:
        tables.refuse("; ".join(violations))
    return LoadResult(tables, violations, should_publish)


def build_sources(
    spark: SparkSession, source: Sources | str, settings: Settings, verify: bool = False
) -> Sources:
    """Open the sources, cleansing the dimension sources if ``settings.cleanse`` is set."""
    sources = Sources.open(spark, source, verify)
    return clean_dimension_sources(sources) if settings.cleanse else sources


def refresh_tables(
    spark: SparkSession,
    source: Sources | str,
    names: Collection[str],
    warehouse: str | None = None,
    **overrides: bool,
) -> LoadResult:
    """Overwrite only the named tables of a warehouse, using its stored settings with ``overrides`` applied.

    Surrogate keys referenced by other tables are preserved, except that facts are rekeyed when customer versions
    are added or dropped.
    """
    tables = TableSet.open(spark, warehouse)
    settings = replace(Settings.from_properties(tables.properties), **overrides)
    TableRefresher(build_sources(spark, source, settings), tables, settings).write(
        names
    )
    violations, _ = run_together(
        spark, [partial(missing_keys, tables, names), partial(log_rejects, tables)]
    )
    return finalize_load(tables, violations)


def get_loaded_tables(
    spark: SparkSession,
    location: str,
    names: Collection[str],
    keep_unloadable: bool = False,
) -> TableSet:
    """Open the warehouse published at ``location``; for a landing zone, load the named tables into a temporary one."""
    if version := get_latest_version(spark, location):
        return TableSet.open(spark, location, version)
    tables = TableSet.open(spark)
    TableRefresher(
        Sources.open(spark, location), tables, keep_unloadable=keep_unloadable
    ).write(names)
    tables.publish()
    return tables


def refresh_warehouse(
    spark: SparkSession,
    source: Sources | str,
    warehouse: str | None = None,
    settings: Settings | None = None,
    strict: bool = False,
) -> LoadResult:
    """Rebuild a warehouse from scratch, reusing only ``dim_date``, and prepare it for incremental loads.

    Invalid rentals and payments are quarantined with a reason; with ``strict``, a quarantined rental causes the
    load to be rejected. Readers see the previous version until the final publish step. The run report is
    published under ``_reports``.
    """
    tables = TableSet.open(spark, warehouse)
    settings = settings or Settings.from_properties(tables.properties)
    sources = build_sources(spark, source, settings, verify=True)
    tables.drop(*(name for name in tables.names if name != "dim_date"))
    run_together(
        spark,
        [
            partial(TableRefresher(sources, tables, settings).write, TABLES),
            partial(
                advance_marks,
                tables,
                {table: sources[table] for table in TABLES_WITH_LAST_UPDATE},
                {},
            ),
            partial(note_place_names, tables, sources),
        ],
    )
    violations, report, *_ = run_together(
        spark,
        [
            partial(missing_keys, tables, TABLES, strict),
            partial(write_run_report, tables, sources, tables.__getitem__),
            partial(log_rejects, tables),
            *(partial(count_facts, tables, name) for name in FACT_TABLES),
        ],
    )
    return finalize_load(tables, violations, report)


def build_warehouse(
    spark: SparkSession, source: Sources | str, warehouse: str | None = None
) -> DataFrame:
    """Run a full refresh and return the row counts of the twelve star schema tables, even if the load is rejected."""
    tables = refresh_warehouse(spark, source, warehouse).tables
    return count_table_rows({name: tables[name] for name in STAR_TABLE_NAMES})
