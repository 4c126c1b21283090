"""Incremental load: update a warehouse with the source rows that changed since its last load."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.loads.dimensions import add_locations, extend_key_map, merge_changes
from reelmart.loads.extract import (
    advance_marks,
    changes_since,
    note_place_names,
    read_marks,
)
from reelmart.loads.facts import (
    count_facts,
    quarantine_table,
    build_quarantine_rows,
    filter_new_payments,
)
from reelmart.loads.history import CUSTOMER_STATES, upsert_customer_versions
from reelmart.loads.refresh import (
    FACT_TABLES,
    LoadResult,
    TableRefresher,
    finalize_load,
    log_rejects,
    missing_keys,
    build_sources,
)
from reelmart.loads.run_reports import write_run_report
from reelmart.operators.changes import filter_new_rows
from reelmart.operators.joins import lookup_join, matching
from reelmart.operators.rules import REJECT_RULE_COLUMN, filter_accepted, apply_rules
from reelmart.operators.summaries import union_with_label, union_all
from reelmart.plans import dimensions, facts, members
from reelmart.plans.keys import SurrogateKeyMaps, get_member_ids
from reelmart.plans.model import DIM_CUSTOMER, FACT_PAYMENT, FACT_RENTAL, TABLES
from reelmart.plans.settings import Settings
from reelmart.session import run_together
from reelmart.sources.landing import (
    TABLES_WITH_LAST_UPDATE,
    TABLES_WITH_DUPLICATES,
    Sources,
    landed_name,
    deduplicate_by_id,
)
from reelmart.sources.tables import FILE_COLUMN, TableSet


class _FactChanges(NamedTuple):
    inserted_rows: int = 0
    updated_rows: int = 0


class IncrementalLoadResult(NamedTuple):
    """The inserted, updated and total row counts of each fact table, and the outcome of the load."""

    summary: DataFrame
    outcome: LoadResult


def update_warehouse(
    spark: SparkSession,
    source: Sources | str,
    warehouse: str,
    settings: Settings | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Incrementally load the rows changed since the warehouse's high-water marks and return the run summary.

    With a ``cutoff``, customers, rentals and payments stored at or after it are deferred to a later run. If a
    published mark has already reached it, the run is a no-op: quarantined facts must not be revalidated
    against superseded rows.
    """
    sources = Sources.open(spark, source, verify=True)
    tables = TableSet.open(spark, warehouse)
    watermarks = read_marks(tables) if cutoff else {}
    if any(
        watermark >= cutoff
        for table in TABLES_WITH_DUPLICATES
        if (watermark := watermarks.get(landed_name(table)))
    ):
        return _build_run_summary(tables, dict.fromkeys(FACT_TABLES, _FactChanges()))
    return load_changes(
        tables, sources.known_before(cutoff, TABLES_WITH_DUPLICATES), settings
    ).summary


def load_changes(
    tables: TableSet,
    source: Sources | str,
    settings: Settings | None = None,
    force: bool = True,
) -> IncrementalLoadResult:
    """Apply source changes to a warehouse snapshot and publish the result.

    Dimensions are upserted and keep their surrogate keys, changed customers get a new version, new facts are
    appended and existing rentals are updated with their latest return. Invalid facts are quarantined and
    revalidated by the next run. Tables and high-water marks are published atomically, so a run can be
    interrupted or retried at any point. The run report is published under ``_reports``.

    A dimension member missing a required key is a constraint violation. With ``force`` the load is published
    anyway, since rejecting it would also block every new fact. Once facts exist, ``settings`` may only extend
    the calendar.
    """
    stored_settings = Settings.from_properties(tables.properties)
    settings = settings or stored_settings
    has_facts = any(name in tables for name in FACT_TABLES)
    if has_facts and not settings.can_continue(stored_settings):
        raise ValueError(
            f"{tables.root} was loaded with {stored_settings}; other settings need a full refresh."
        )

    spark = tables.spark
    sources = build_sources(tables.spark, source, settings, verify=True)
    quarantined_dfs = {
        table: tables[quarantine_table(table)].drop(REJECT_RULE_COLUMN)
        for table in ("rental", "payment")
        if quarantine_table(table) in tables
    }
    loader = _IncrementalLoader(
        sources,
        _stage_incremental_sources(sources, tables),
        quarantined_dfs,
        tables,
        settings,
    )
    loader.dimensions()
    if has_facts or loader.work is not sources:
        load_facts = partial(run_together, spark, [loader.rentals, loader.payments])
        write_report = loader.report
    else:
        # On the initial load every fact comes from this run, so the report can skip filtering the tables by id.
        load_facts = loader.first_facts
        write_report = partial(write_run_report, tables, sources, tables.__getitem__)
    fact_changes, violations = run_together(
        spark, [load_facts, partial(missing_keys, tables, TABLES)]
    )
    report, _ = run_together(spark, [write_report, partial(log_rejects, tables)])
    summary_df = _build_run_summary(
        tables, dict(zip(FACT_TABLES, fact_changes, strict=True))
    )
    return IncrementalLoadResult(
        summary_df, finalize_load(tables, violations, report, force)
    )


def _build_run_summary(
    tables: TableSet, changes_by_table: Mapping[str, _FactChanges]
) -> DataFrame:
    single_row_df = tables.spark.range(0, 1, numPartitions=1)
    summary_dfs = {}
    for name, changes in changes_by_table.items():
        counts = {
            **changes._asdict(),
            "row_count": count_facts(tables, name, changes.inserted_rows),
        }
        summary_dfs[name] = single_row_df.select(
            *(
                F.lit(count).cast("bigint").alias(column)
                for column, count in counts.items()
            )
        )
    return union_with_label("table_name", summary_dfs)


def _stage_incremental_sources(sources: Sources, tables: TableSet) -> Sources:
    """Return the sources filtered to the rows this run must process, and advance the high-water marks.

    Films, stores, staff and casts are read in full because they depend on tables with no update timestamp.
    """
    spark = tables.spark
    watermarks = read_marks(tables)
    if note_place_names(tables, sources):
        watermarks.pop(landed_name("address"), None)
    changed_dfs = changes_since(sources, watermarks, TABLES_WITH_LAST_UPDATE)
    if not watermarks:
        advance_marks(tables, changed_dfs, watermarks)
        return sources

    batch_dfs = {
        table: changed_dfs[table]
        for table in ("address", "actor", "customer", "rental", "payment")
    }
    inventory_df = sources["inventory"]
    affected_inventory_dfs = (
        lookup_join(
            inventory_df,
            changed_dfs[parent].select(f"{parent}_id"),
            f"{parent}_id",
            spread_by="inventory_id",
            how="inner",
        )
        for parent in ("film", "store")
    )
    batch_dfs["inventory"] = union_all(
        [changed_dfs["inventory"], *affected_inventory_dfs]
    ).distinct()
    staging_tasks = [partial(tables.stage, df) for df in batch_dfs.values()]
    *staged_dfs, _ = run_together(
        spark, [*staging_tasks, partial(advance_marks, tables, changed_dfs, watermarks)]
    )
    return sources.replacing(**dict(zip(batch_dfs, staged_dfs, strict=True)))


@dataclass(frozen=True)
class _IncrementalLoader:
    """The steps of one incremental run, which loads the batch ``work``, a subset of ``sources``, into ``tables``.

    ``waiting`` holds the rentals and payments quarantined by earlier runs. Their ids span the whole history,
    but none is in the fact tables, so existing facts are looked up only for the ids in ``work``.
    """

    sources: Sources
    work: Sources
    waiting: Mapping[str, DataFrame]
    tables: TableSet
    settings: Settings

    def dimensions(self) -> None:
        tables, spark = self.tables, self.tables.spark
        tasks = [partial(add_locations, tables, members.addresses(self.work))]
        for dimension in ("language", "category", "actor", "film", "store", "staff"):
            tasks.append(
                partial(
                    extend_key_map,
                    tables,
                    dimension,
                    get_member_ids(self.work, dimension),
                )
            )
        tasks.append(partial(self._refresh.write, ["dim_date"]))
        remapped_addresses_df, *_ = run_together(spark, tasks)

        merge_tasks = [
            partial(self._merge_dimension, name)
            for name in dimensions.DIMENSION_BUILDERS
            if name != DIM_CUSTOMER.name
        ]
        run_together(
            spark,
            [
                partial(self._version_customers, remapped_addresses_df),
                self._merge_cast,
                *merge_tasks,
            ],
        )

    def first_facts(self) -> list[_FactChanges]:
        self._refresh.write_facts(FACT_TABLES)
        return [_FactChanges(self.tables[name].count()) for name in FACT_TABLES]

    def rentals(self) -> _FactChanges:
        tables, name = self.tables, FACT_RENTAL.name
        if name not in tables:
            self._refresh.write_facts([name])
            return _FactChanges(tables[name].count())
        candidates_df = self._offered("rental")
        resolver = facts.FactKeyResolver.over_tables(tables, self.settings)
        existing_df = tables.stage(
            matching(tables.located(name), self.work["rental"], ["rental_id"])
        )
        resolved_df = resolver.rentals(
            filter_new_rows(
                deduplicate_by_id("rental", candidates_df), existing_df, "rental_id"
            ),
            candidates_df,
        )
        changed_returns_df = facts.get_changed_returns(
            existing_df, self.work.current("rental"), self.settings
        )
        checked_df, updates_df = run_together(
            tables.spark,
            [
                partial(
                    tables.stage,
                    apply_rules(
                        resolved_df, facts.rental_rules(self.settings.calendar)
                    ),
                ),
                partial(tables.stage, changed_returns_df),
            ],
        )
        inserts_df = facts.rental_facts(filter_accepted(checked_df), self.settings)
        tables.replace_matching(
            name,
            updates_df.select("rental_id", FILE_COLUMN),
            inserts_df.unionByName(updates_df.drop(FILE_COLUMN)),
        )
        tables.write(
            quarantine_table("rental"), build_quarantine_rows("rental", checked_df)
        )
        return _FactChanges(inserts_df.count(), updates_df.count())

    def payments(self) -> _FactChanges:
        tables = self.tables
        name = FACT_PAYMENT.name
        calendar = self.settings.calendar
        if name not in tables:
            self._refresh.write_facts([name])
            return _FactChanges(tables[name].count())
        candidates_df = self._offered("payment")
        resolver = facts.FactKeyResolver.over_tables(tables, self.settings)
        rented_copies_df = resolver.rented_copies(
            tables.stage(facts.get_rentals_for_payments(self.sources, candidates_df))
        )
        new_payments_df = filter_new_payments(
            tables, name, self.work["payment"], calendar, self.waiting["payment"]
        )
        resolved_df = resolver.payments(
            new_payments_df, candidates_df, rented_copies_df
        )
        checked_df = tables.stage(
            apply_rules(resolved_df, facts.payment_rules(self.settings))
        )
        inserts_df = facts.build_payment_facts(
            filter_accepted(checked_df), self.settings
        )
        tables.append(name, inserts_df)
        tables.write(
            quarantine_table("payment"), build_quarantine_rows("payment", checked_df)
        )
        return _FactChanges(inserts_df.count())

    def report(self) -> TableSet:
        """Reconcile this run's source rows with the written facts that have the same ids.

        Every quarantined row is retried on each run, so the reported differences cover the whole source.
        """
        candidate_dfs = {table: self._offered(table) for table in ("rental", "payment")}

        def get_written_facts(table: str) -> DataFrame:
            accepted_ids_df = filter_new_rows(
                candidate_dfs[table].select(f"{table}_id"),
                self.tables[quarantine_table(table)],
                f"{table}_id",
            )
            return matching(
                self.tables[f"fact_{table}"],
                self.tables.stage(accepted_ids_df),
                [f"{table}_id"],
            )

        written_dfs = run_together(
            self.tables.spark,
            (partial(get_written_facts, table) for table in candidate_dfs),
        )
        return write_run_report(
            self.tables,
            self.work.replacing(**candidate_dfs),
            dict(zip(FACT_TABLES, written_dfs, strict=True)).get,
        )

    @property
    def _refresh(self) -> TableRefresher:
        return TableRefresher(self.sources, self.tables, self.settings)

    def _offered(self, table: str) -> DataFrame:
        return (
            self.work[table].unionByName(self.waiting[table])
            if table in self.waiting
            else self.work[table]
        )

    def _merge(self, name: str, df: DataFrame) -> None:
        merge_changes(
            self.tables, name, TABLES[name].conform(df), TABLES[name].primary_key
        )

    def _merge_dimension(self, name: str) -> None:
        dimension_df = dimensions.DIMENSION_BUILDERS[name](
            self.work, SurrogateKeyMaps(self.tables)
        )
        if name == "bridge_film_category":
            # Overwrite instead of merging, so a deleted pair cannot remain as a film's second primary category.
            self.tables.write(name, TABLES[name].conform(dimension_df))
        else:
            self._merge(name, dimension_df)

    def _merge_cast(self) -> None:
        film_actors_df = dimensions.film_actors(
            self.work, SurrogateKeyMaps(self.tables)
        )
        checked_df = self.tables.stage(
            apply_rules(film_actors_df, dimensions.CAST_RULES)
        )
        self._merge("bridge_film_actor", filter_accepted(checked_df))
        self.tables.write(
            quarantine_table("film_actor"),
            build_quarantine_rows("film_actor", checked_df),
        )

    def _version_customers(self, remapped_addresses_df: DataFrame) -> None:
        tables = self.tables
        changes_df = self.work["customer"]
        if CUSTOMER_STATES in tables:
            # An address corrected in place updates its customers' location without creating a new version.
            address_ids_df = remapped_addresses_df.select("address_id")
            affected_states_df = lookup_join(
                tables[CUSTOMER_STATES],
                address_ids_df,
                "address_id",
                spread_by="customer_id",
                how="inner",
            )
            changes_df = changes_df.unionByName(affected_states_df)
        upsert_customer_versions(tables, changes_df)
