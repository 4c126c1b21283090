"""SCD Type 2 customer history that is independent of how changes are batched, ordered or replayed.

Each customer's last state of each day is stored alongside the versions. A batch appends its new states,
rebuilds the versions of the affected customers from their states, and writes the versions that changed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import full_name
from reelmart.operators.joins import matching
from reelmart.operators.numbering import largest_key, with_row_numbers
from reelmart.plans.dimensions import CUSTOMER_HISTORY
from reelmart.plans.keys import SurrogateKeyMaps, key_map_table
from reelmart.plans.model import DIM_CUSTOMER
from reelmart.session import run_together
from reelmart.sources.tables import TableLayout, TableSet

CUSTOMER_STATES = "customer_states"
CUSTOMER_LAYOUT = TableLayout(cluster_by=["customer_id"])
VERSION_KEY_COLUMNS = ["customer_id", "eff_start_date"]


def rebuild_customer_versions(tables: TableSet, changes_df: DataFrame) -> DataFrame:
    """Append source customer rows to the stored states and return all versions of the affected customers.

    The states table is append-only. A state superseded by a later one on the same day is ignored on read.
    """
    if CUSTOMER_STATES not in tables:
        tables.write(
            CUSTOMER_STATES, CUSTOMER_HISTORY.daily_states(changes_df), CUSTOMER_LAYOUT
        )
        return CUSTOMER_HISTORY.versions(tables[CUSTOMER_STATES])
    existing_df = tables.stage(
        matching(tables[CUSTOMER_STATES], changes_df, ["customer_id"])
    )
    states_df = CUSTOMER_HISTORY.daily_states(changes_df.unionByName(existing_df))
    tables.append(
        CUSTOMER_STATES,
        states_df.join(existing_df, ["customer_id", "last_update"], "left_anti"),
    )
    return CUSTOMER_HISTORY.versions(states_df)


def get_changed_versions(
    tables: TableSet, table_name: str, versions_df: DataFrame
) -> DataFrame:
    """Return the versions that are new or changed relative to ``table_name``, with their ``customer_key``.

    Existing versions keep their surrogate key; new versions get the next available one.
    """

    def assign_surrogate_keys(df: DataFrame, offset: int) -> DataFrame:
        return with_row_numbers(
            df, "customer_id", "customer_key", after=offset, ties=["eff_start_date"]
        )

    versions_df = tables.stage(versions_df)
    if table_name not in tables:
        return assign_surrogate_keys(versions_df, 0)
    existing_df = matching(tables[table_name], versions_df, ["customer_id"])
    keyed_df = CUSTOMER_HISTORY.inherit_keys(versions_df, existing_df, "customer_key")
    changed_df, max_key = run_together(
        tables.spark,
        [
            partial(
                tables.stage, keyed_df.exceptAll(existing_df.select(*keyed_df.columns))
            ),
            partial(largest_key, tables[table_name], "customer_key"),
        ],
    )
    has_key = F.col("customer_key").isNotNull()
    return changed_df.filter(has_key).unionByName(
        assign_surrogate_keys(changed_df.filter(~has_key).drop("customer_key"), max_key)
    )


def merge_customer_history(
    tables: TableSet, table_name: str, changes_df: DataFrame
) -> None:
    """Merge source customer rows into the SCD Type 2 dimension ``table_name``, preserving its surrogate keys."""
    tables.upsert(
        table_name,
        get_changed_versions(
            tables, table_name, rebuild_customer_versions(tables, changes_df)
        ),
        VERSION_KEY_COLUMNS,
        CUSTOMER_LAYOUT,
    )


def upsert_customer_versions(tables: TableSet, changes_df: DataFrame) -> None:
    """Upsert source customer rows into ``dim_customer`` and update the key map with the current versions."""
    versions_df = SurrogateKeyMaps(tables).attach(
        rebuild_customer_versions(tables, changes_df),
        "location",
        "customer_id",
        profile=changes_df,
    )
    changed_df = get_changed_versions(
        tables, DIM_CUSTOMER.name, versions_df.withColumn("full_name", full_name())
    )
    upserts_df = tables.stage(DIM_CUSTOMER.conform(changed_df))
    current_keys_df = upserts_df.filter("is_current").select(
        "customer_id", "customer_key"
    )
    run_together(
        tables.spark,
        [
            partial(
                tables.upsert,
                DIM_CUSTOMER.name,
                upserts_df,
                VERSION_KEY_COLUMNS,
                CUSTOMER_LAYOUT,
            ),
            partial(
                tables.upsert,
                key_map_table("customer"),
                current_keys_df,
                ["customer_id"],
                CUSTOMER_LAYOUT,
            ),
        ],
    )
