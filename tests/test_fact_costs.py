"""Tests that loads avoid unnecessary shuffles and writes of full fact rows."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from reelmart.files import materialize
from reelmart.loads.refresh import FACT_TABLES, refresh_tables
from reelmart.operators.dedup import (
    get_latest_rows,
    get_latest_full_rows,
    deduplicate_by_key,
)
from reelmart.operators.joins import matching
from reelmart.sources.tables import TableSet
from tests.landings import write_landing, make_minimal_tables, make_row
from tests.support import configured, find_executed_plan_nodes, values


def count_shuffled_rows(df, column):
    shuffles = (
        node
        for node in find_executed_plan_nodes(df, "Exchange")
        if column in node.child().toString()
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


def test_writes_both_fact_tables_without_staging_extra_copy_of_rentals(
    spark, landing, no_broadcast
):
    rentals = [
        make_row("rental", 1),
        make_row("rental", 2, customer_id=9),
        make_row("rental", 3, inventory_id=9),
    ]
    payments = [
        make_row("payment", row_id, rental_id=row_id) for row_id in (1, 1, 2, 3, 4)
    ]
    write_landing(landing, **make_minimal_tables(rental=rentals, payment=payments))
    with patch.object(
        TableSet, "stage", autospec=True, side_effect=TableSet.stage
    ) as stage_spy:
        tables = refresh_tables(spark, landing, FACT_TABLES).tables
    assert not any(
        "rental_date" in call.args[1].columns for call in stage_spy.call_args_list
    )
    assert values(tables["fact_payment"], "payment_id", "film_key", "store_key") == [
        (1, 1, 1),
        (2, 1, 1),
    ]
    assert values(tables["rejected_payment"], "payment_id", "reject_rule") == [
        (3, "unknown_copy"),
        (4, "unknown_rental"),
    ]


def test_large_sparse_batch_shuffles_only_matching_stored_rows(spark, no_broadcast):
    stored_df = materialize(
        spark.range(20_000).selectExpr("id", "sha1(string(id)) AS payload")
    )
    matched_df = matching(stored_df, spark.range(0, 20_000, 2), ["id"])
    assert sorted(row.id for row in matched_df.collect()) == list(range(0, 20_000, 2))
    assert count_shuffled_rows(matched_df, "payload") == 10_000


def test_deduplication_shuffles_full_rows_only_for_duplicate_keys(spark):
    df = materialize(
        spark.range(1010).selectExpr("id % 1000 AS id", "id % 1000 * 7 AS payload")
    )
    deduplicated_df = deduplicate_by_key(df, "id", materialize)
    assert sorted(deduplicated_df.collect()) == [(i, i * 7) for i in range(1000)]
    assert 10 <= count_shuffled_rows(deduplicated_df, "payload") <= 20


@pytest.mark.parametrize("words", [1, 1000])
def test_deduplication_is_exact_despite_bitmap_collisions(spark, words):
    ids = [-(2**63), -64, -1, 0, 63, 64, 2**63 - 1, None]
    df = spark.createDataFrame(
        list(enumerate(ids + ids[1::2])), "position int, id bigint"
    )
    with patch("reelmart.operators.sieve.WORDS", words):
        assert values(deduplicate_by_key(df, "id", materialize), "id") == ids


def test_get_latest_full_rows_matches_get_latest_rows(spark):
    versions = [
        (1, "old", 1),
        (1, None, 2),
        (1, None, 2),
        (2, "undated", None),
        (None, "no id", 1),
    ]
    df = spark.createDataFrame(versions, "id int, v string, t int")
    assert values(get_latest_full_rows(df, ["id"], "t")) == values(
        get_latest_rows(df, ["id"], "t")
    )


@pytest.mark.parametrize(
    ("columns", "chosen", "codec"),
    [(2, None, "SNAPPY"), (5, None, "ZSTD"), (5, "gzip", "GZIP")],
)
def test_wide_tables_use_zstd_unless_session_sets_codec(
    spark, target, columns, chosen, codec
):
    with configured(
        spark, {"spark.sql.parquet.compression.codec": chosen} if chosen else {}
    ):
        TableSet.open(spark, target).write(
            "t",
            spark.range(0, 3, 1, 1).selectExpr(
                *(f"id AS c{n}" for n in range(columns))
            ),
        )
    (file,) = Path(target).rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == codec
