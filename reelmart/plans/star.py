"""Star schema interface for reports, backed by a loaded warehouse or directly by landed sources."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.rules import passing
from reelmart.plans import dimensions, facts, members
from reelmart.plans.calendar import Calendar
from reelmart.plans.keys import UncheckedKeyMaps
from reelmart.plans.model import DATE_KEY_COLUMNS, TABLES
from reelmart.plans.settings import Settings
from reelmart.sources.landing import Sources, deduplicate_by_id
from reelmart.sources.tables import TableSet, get_latest_version


class StarSchema(ABC):
    """A consistent snapshot of the warehouse tables, accessed by name."""

    def __init__(self, settings: Settings) -> None:
        self.settings = settings
        self.calendar = settings.calendar

    @staticmethod
    def open(spark: SparkSession, warehouse: StarSchema | str) -> StarSchema:
        """Open the published warehouse at a location, falling back to a view over its landed sources."""
        if isinstance(warehouse, StarSchema):
            return warehouse
        if version := get_latest_version(spark, warehouse):
            return StoredStar(TableSet.open(spark, warehouse, version))
        return SourceStarSchema(Sources.open(spark, warehouse))

    @abstractmethod
    def __getitem__(self, name: str) -> DataFrame:
        """Return the named table with all its columns."""

    @abstractmethod
    def during(self, period: Calendar) -> StarSchema:
        """Return a view with ``period`` as its calendar, so that reports cover only that date range."""

    def films(self, *attributes: str) -> DataFrame:
        """Select ``film_key`` and the given attributes from ``dim_film``."""
        return self["dim_film"].select("film_key", *attributes)


class StoredStar(StarSchema):
    """A star schema over stored tables. With a ``period``, fact partitions outside its months are pruned."""

    def __init__(self, tables: TableSet, period: Calendar | None = None) -> None:
        stored_settings = Settings.from_properties(tables.properties)
        super().__init__(
            replace(stored_settings, calendar=period or stored_settings.calendar)
        )
        self._tables = tables
        self._period = period

    def __getitem__(self, name: str) -> DataFrame:
        df, period = self._tables[name], self._period
        if period is None or name not in DATE_KEY_COLUMNS:
            return df
        start_key, end_key = (int(f"{day:%Y%m%d}") for day in period.span)
        if "month_key" in df.columns:
            df = df.filter(F.col("month_key").between(start_key // 100, end_key // 100))
        return df.filter(F.col(DATE_KEY_COLUMNS[name]).between(start_key, end_key))

    def during(self, period: Calendar) -> StarSchema:
        return StoredStar(self._tables, period)


class SourceStarSchema(StarSchema):
    """A star schema built as lazy plans over the sources, for querying without running a load first.

    Natural keys replace surrogate keys and each address is a separate location; neither affects report results.
    No keys are generated, nothing is written, and Spark reads only the tables and columns that a report uses.
    """

    def __init__(self, sources: Sources, settings: Settings = Settings()) -> None:
        super().__init__(settings)
        self._sources = sources
        self._keys = UncheckedKeyMaps(sources)
        self._plans: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._plans:
            self._plans[name] = self._plan(name)
        return self._plans[name]

    def during(self, period: Calendar) -> StarSchema:
        return SourceStarSchema(self._sources, replace(self.settings, calendar=period))

    def films(self, *attributes: str) -> DataFrame:
        base_films = dimensions.films_without_category(self._sources, self._keys)
        if set(attributes) <= set(base_films.columns):
            return base_films.select("film_key", *attributes)
        return super().films(*attributes)

    @cached_property
    def _resolver(self) -> facts.FactKeyResolver:
        return facts.FactKeyResolver.over_sources(self._sources)

    def _plan(self, name: str) -> DataFrame:
        sources = self._sources
        key_maps = self._keys
        calendar = self.calendar
        match name:
            case "dim_date":
                return calendar.dimension(sources.spark)
            case "fact_rental":
                resolved = self._resolver.rentals(
                    sources.current("rental"), sources["rental"]
                )
                return facts.rental_facts(
                    passing(resolved, facts.rental_rules(calendar)), self.settings
                )
            case "fact_payment":
                raw_payments = (
                    sources["payment"]
                    .filter(calendar.covers("payment_date"))
                    .filter("rental_id IS NOT NULL")
                )
                rented_copies = self._resolver.rented_copies(sources["rental"])
                resolved = self._resolver.payments(
                    deduplicate_by_id("payment", raw_payments),
                    raw_payments,
                    rented_copies,
                )
                return facts.build_payment_facts(
                    passing(resolved, facts.payment_rules(self.settings)), self.settings
                )
            case "dim_location":
                locations = key_maps.attach(members.addresses(sources), "location")
                df = locations.withColumnRenamed("address_id", "first_address_id")
            case "bridge_film_actor":
                df = passing(
                    dimensions.film_actors(sources, key_maps), dimensions.CAST_RULES
                )
            case _:
                df = dimensions.DIMENSION_BUILDERS[name](sources, key_maps)
        return TABLES[name].conform(df)
