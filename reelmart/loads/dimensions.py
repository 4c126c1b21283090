"""Maintain stored surrogate key maps and dimension tables. Every step is idempotent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.changes import (
    CHANGE_TYPE_COLUMN,
    INSERTED,
    detect_changes,
    filter_new_rows,
)
from reelmart.operators.joins import lookup_join, prune_to_batch_keys
from reelmart.operators.numbering import largest_key, with_row_numbers
from reelmart.plans.keys import SurrogateKeyMaps, id_column, key_column, key_map_table
from reelmart.plans.members import ADDRESS_COLUMNS
from reelmart.plans.model import DIM_LOCATION
from reelmart.sources.tables import TableSet


def extend_key_map(tables: TableSet, dimension: str, ids: DataFrame) -> None:
    """Assign sequential surrogate keys, in id order, to any of the distinct ``ids`` not yet in the key map.

    Existing keys never change. Any additional columns in ``ids`` are stored alongside the keys.
    """
    table_name = key_map_table(dimension)
    id_col = id_column(dimension)
    key_col = key_column(dimension)
    max_key = 0
    if table_name in tables:
        ids = tables.stage(filter_new_rows(ids, tables[table_name], id_col))
        if ids.isEmpty():
            return
        max_key = largest_key(tables[table_name], key_col)
    tables.append(table_name, with_row_numbers(ids, id_col, key_col, after=max_key))


def add_locations(tables: TableSet, addresses: DataFrame) -> DataFrame:
    """Append new locations to ``dim_location`` and map each address to its location key.

    New locations are keyed in order of their smallest address id. Returns the key map's inserted and updated rows.
    """
    table_name, max_key = DIM_LOCATION.name, 0
    # A struct join key compares field by field, is null-safe, and avoids the delimiter collisions of concatenation.
    location = F.struct(*ADDRESS_COLUMNS).alias("place")
    addresses = addresses.select("address_id", location)
    locations = addresses.groupBy("place").agg(
        F.min("address_id").alias("first_address_id")
    )
    if table_name in tables:
        locations = filter_new_rows(
            locations, tables[table_name].select(location), "place"
        )
        max_key = largest_key(tables[table_name], "location_key")
    new_locations = tables.stage(locations.select("place.*", "first_address_id"))
    tables.append(
        table_name,
        DIM_LOCATION.conform(
            with_row_numbers(new_locations, "first_address_id", "location_key", max_key)
        ),
    )

    location_lookup = prune_to_batch_keys(
        tables[table_name].select(location, "location_key", "first_address_id"),
        addresses,
        "place",
    )
    keyed_addresses = lookup_join(
        addresses, location_lookup, "place", spread_by="address_id"
    )
    is_first_address = F.col("address_id") == F.col("first_address_id")
    mapping = keyed_addresses.select(
        "address_id", "location_key", is_first_address.alias("created_location")
    )
    return merge_changes(tables, key_map_table("location"), mapping, ["address_id"])


def merge_changes(
    tables: TableSet,
    table_name: str,
    rows: DataFrame,
    keys: Sequence[str],
    overwrite: bool = True,
) -> DataFrame:
    """Upsert new and changed rows, or only insert new rows if ``overwrite`` is false.

    Rows are never deleted. Returns the written rows with their ``change_type``, readable until the next publish.
    """
    if table_name not in tables:
        tables.write(table_name, rows)
        return tables[table_name].withColumn(CHANGE_TYPE_COLUMN, F.lit(INSERTED))
    changes = detect_changes(rows, tables[table_name], keys)
    if not overwrite:
        changes = changes.filter(F.col(CHANGE_TYPE_COLUMN) == INSERTED)
    changes = tables.stage(changes)
    tables.upsert(table_name, changes, keys)
    return changes


def upsert_dimension(
    tables: TableSet, dimension: str, members: DataFrame, overwrite: bool = True
) -> DataFrame:
    """Upsert ``members`` (one row per id) into ``dim_<dimension>``, preserving existing surrogate keys."""
    id_col = id_column(dimension)
    key_col = key_column(dimension)
    extend_key_map(tables, dimension, members.select(id_col))
    keyed_members = (
        SurrogateKeyMaps(tables)
        .attach(members, dimension)
        .select(key_col, *members.columns)
    )
    return merge_changes(
        tables, f"dim_{dimension}", keyed_members, [key_col], overwrite
    )
