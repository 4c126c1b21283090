"""Key maps that translate a dimension's source ids into the keys that other tables reference."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.joins import lookup_join
from reelmart.plans.members import addresses, categories
from reelmart.sources.landing import Sources
from reelmart.sources.tables import TableSet


def id_column(dimension: str) -> str:
    """Return the name of the dimension's source id (natural key) column."""
    return "address_id" if dimension == "location" else f"{dimension}_id"


def key_column(dimension: str) -> str:
    """Return the name of the dimension's warehouse key column."""
    return f"{dimension}_key"


def key_map_table(dimension: str) -> str:
    """Return the name of the table that persists the dimension's key map between loads."""
    return f"key_map_{dimension}"


def get_member_ids(sources: Sources, dimension: str) -> DataFrame:
    """Return the distinct source ids of a dimension's members."""
    if dimension == "location":
        return addresses(sources).select("address_id")
    if dimension == "category":
        return categories(sources).select("category_id")
    return sources.ids(dimension)


class KeyMaps(ABC):
    """Base class that provides an id-to-key map for each dimension."""

    @abstractmethod
    def key_map(self, dimension: str) -> DataFrame:
        """Return one row per dimension member, with its source id and key."""

    def attach(
        self,
        df: DataFrame,
        dimension: str,
        spread_by: str | None = None,
        role: str | None = None,
        profile: DataFrame | None = None,
    ) -> DataFrame:
        """Add the dimension key for each source id in ``df``; unmatched ids get a null key.

        ``spread_by`` and ``profile`` are passed to ``lookup_join`` to handle skew when rows can share an id.
        ``role`` names a role-playing dimension, such as ``original_language``.
        """
        id_col = id_column(role or dimension)
        key_col = key_column(role or dimension)
        key_map_df = self.key_map(dimension).toDF(id_col, key_col)
        return lookup_join(
            df, key_map_df, id_col, spread_by=spread_by or id_col, profile=profile
        )


class SurrogateKeyMaps(KeyMaps):
    """Key maps backed by the dense surrogate keys that loads have assigned and persisted."""

    def __init__(self, tables: TableSet) -> None:
        self._tables = tables

    def key_map(self, dimension: str) -> DataFrame:
        return self._tables[key_map_table(dimension)].select(
            id_column(dimension), key_column(dimension)
        )


class NaturalKeyMaps(KeyMaps):
    """Key maps that use source ids as keys, for jobs that persist no dimensions and so need no surrogate keys."""

    def __init__(self, sources: Sources) -> None:
        self._sources = sources

    def key_map(self, dimension: str) -> DataFrame:
        ids_df = get_member_ids(self._sources, dimension)
        return ids_df.withColumn(key_column(dimension), F.col(id_column(dimension)))


class UncheckedKeyMaps(NaturalKeyMaps):
    """Natural key maps that copy the source id into the key column without a join.

    An unknown member gets an orphaned key instead of a null one. Neither matches anything, so downstream
    joins behave the same.
    """

    def attach(
        self,
        df: DataFrame,
        dimension: str,
        spread_by: str | None = None,
        role: str | None = None,
        profile: DataFrame | None = None,
    ) -> DataFrame:
        return df.withColumn(
            key_column(role or dimension), F.col(id_column(role or dimension))
        )
