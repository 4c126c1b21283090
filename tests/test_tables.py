"""Tests for table publishing, updates, rollback and scratch space."""

from __future__ import annotations

import json
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from reelmart.files import ScratchSpace, list_directory, get_shared_dir
from reelmart.plans.model import FACT_RENTAL
from reelmart.session import run_together
from reelmart.sources.tables import FILE_COLUMN, TableLayout, TableSet
from tests.support import configured, read_published_tables, values

PARTITIONED_LAYOUT = TableLayout(partition_by=["part"], cluster_by=["id"])


def make_range_df(spark, start, end, label):
    return spark.range(start, end).select(
        "id", (F.col("id") / 10).cast("int").alias("part"), F.lit(label).alias("v")
    )


def publish(spark, target, df):
    tables = TableSet.open(spark, target)
    tables.write("t", df, PARTITIONED_LAYOUT)
    tables.publish()
    return tables


def test_changes_are_invisible_until_published(spark, target):
    tables = publish(spark, target, make_range_df(spark, 0, 1, "old"))
    reader = TableSet.open(spark, target)
    tables.write("t", make_range_df(spark, 0, 1, "new"))
    tables.write("u", spark.range(1))
    assert read_published_tables(spark, target) == {"t": [(0, "old", 0)]}
    tables.publish()
    assert read_published_tables(spark, target) == {"t": [(0, 0, "new")], "u": [(0,)]}
    assert values(reader["t"], "v") == ["old"]


def test_publish_fails_on_concurrent_write_conflict(spark, target):
    stale_writer = TableSet.open(spark, target)
    publish(spark, target, make_range_df(spark, 0, 1, "quick"))
    stale_writer.write("t", make_range_df(spark, 0, 1, "slow"))
    with pytest.raises(FileExistsError):
        stale_writer.publish()
    assert values(TableSet.open(spark, target)["t"], "v") == ["quick"]


def test_each_rollback_reverts_one_version(spark, target):
    for label in "abc":
        tables = publish(spark, target, make_range_df(spark, 0, 1, label))
    for label in "ba":
        tables = tables.roll_back()
        assert values(TableSet.open(spark, target)["t"], "v") == [label]
    with pytest.raises(ValueError, match="no earlier"):
        tables.roll_back()


def test_upsert_rewrites_only_affected_files(spark, target, any_size):
    tables = publish(spark, target, make_range_df(spark, 0, 30, "old"))
    original_files = set(tables["t"].inputFiles())
    tables.upsert(
        "t", make_range_df(spark, 28, 32, "new").select("v", "part", "id"), ["id"]
    )
    tables.publish()
    result_df = TableSet.open(spark, target)["t"]
    assert values(result_df, "id", "part", "v") == [
        (i, i // 10, "old" if i < 28 else "new") for i in range(32)
    ]
    replaced_files = original_files - set(result_df.inputFiles())
    assert replaced_files and all("part=2" in file for file in replaced_files)


def test_manifest_lists_individual_files_only_for_modified_partitions(spark, target):
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        tables = publish(spark, target, make_range_df(spark, 0, 200, "old"))
    assert len(tables["t"].inputFiles()) >= 100
    tables.upsert("t", make_range_df(spark, 25, 26, "new"), ["id"])
    tables.publish()
    paths = json.loads(max(Path(target, "_versions").glob("*.json")).read_text())[
        "tables"
    ]["t"]["paths"]
    assert len(paths) <= 25 and all(
        "/part=2/" in path for path in paths if path.endswith(".parquet")
    )
    assert values(tables["t"], "id", "v") == [
        (i, "new" if i == 25 else "old") for i in range(200)
    ]


def test_upsert_handles_escaped_partition_paths(spark, target):
    tables = TableSet.open(spark, target)
    schema = "id int, v string, part string"
    initial_df = spark.createDataFrame(
        [(1, "old", "a b%"), (2, "old", "c=d/e"), (3, "old", None)], schema
    )
    tables.write("t", initial_df, PARTITIONED_LAYOUT)
    tables.upsert("t", spark.createDataFrame([(1, "new", "x")], schema), ["id"])
    assert values(tables["t"]) == [
        (1, "new", "x"),
        (2, "old", "c=d/e"),
        (3, "old", None),
    ]


@pytest.mark.parametrize("kept", [0, 15, 30])
def test_write_except_separates_valid_and_rejected_rows(spark, target, kept):
    tables = TableSet.open(spark, target)
    df = make_range_df(spark, 0, 30, "x").withColumn(
        "why", F.when(F.col("id") >= kept, "too large")
    )
    assert values(
        tables.write_except("t", df, PARTITIONED_LAYOUT, "why"), "id"
    ) == list(range(kept, 30))
    tables.append("t", make_range_df(spark, -1, 0, "x"))
    tables.publish()
    assert read_published_tables(spark, target) == {
        "t": [(i, "x", int(i / 10)) for i in range(-1, kept)]
    }


def test_large_partition_is_written_by_multiple_tasks(spark, target):
    tables = TableSet.open(spark, target)
    df = make_range_df(spark, 0, 100_000, "x")
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        tables.write(
            "t",
            df.repartition(8).withColumn("part", F.least("part", F.lit(1))),
            PARTITIONED_LAYOUT,
        )
    assert sum("part=1" in file for file in tables["t"].inputFiles()) >= 4


def test_month_partition_is_clustered_by_customer_and_splits_hot_key(spark, target):
    hot_key = 500
    customer_key = (
        F.when(F.col("id") % 3 == 0, hot_key)
        .otherwise(F.pmod(F.xxhash64("id"), 1000))
        .alias("customer_key")
    )
    rentals_df = spark.range(0, 100_000, numPartitions=8).select(
        F.col("id").alias("rental_id"), customer_key
    )
    tables = TableSet.open(spark, target)
    small_files_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, small_files_conf):
        tables.write(
            "t", rentals_df.withColumn("month_key", F.lit(201007)), FACT_RENTAL.layout
        )
    file_stats_df = (
        tables["t"]
        .groupBy("_metadata.file_path")
        .agg(F.min("customer_key"), F.max("customer_key"))
    )
    key_ranges = values(file_stats_df.drop("file_path"))
    assert len(key_ranges) >= 8
    assert all(high <= low for (_, high), (low, _) in pairwise(key_ranges))
    assert sum(low <= hot_key <= high for low, high in key_ranges) >= 4


def test_compaction_preserves_rows_and_retains_old_files(spark, target):
    tables = publish(spark, target, make_range_df(spark, 0, 0, "none"))
    assert tables["t"].isEmpty()
    for i in range(3):
        tables.append("t", make_range_df(spark, i, i + 1, "x"))
    original_files = set(Path(target).rglob("*.parquet"))
    tables.compact("t")
    tables.publish()
    assert (values(tables["t"], "id"), len(tables["t"].inputFiles())) == ([0, 1, 2], 1)
    assert original_files < set(Path(target).rglob("*.parquet"))


def test_scratch_space_uses_shared_dir_and_deletes_only_its_own_files(spark):
    retained_df = ScratchSpace(spark).keep(spark.range(3))
    with ScratchSpace(spark) as scratch:
        file = scratch.keep(spark.range(3)).inputFiles()[0]
    assert get_shared_dir(spark).removeprefix("file:") in file
    assert list_directory(spark, file.rpartition("/")[0]) == []
    assert retained_df.count() == 3


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_concurrent_jobs_inherit_local_properties_and_propagate_errors(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "this test")
    assert (
        run_together(spark, [lambda: context.getLocalProperty("owner")] * 2)
        == ["this test"] * 2
    )
    context.setLocalProperty("owner", None)
    with pytest.raises(ZeroDivisionError):
        run_together(spark, [lambda: 1, lambda: 1 / 0])


def test_replace_matching_skips_file_lookup_when_keys_include_file_paths(spark, target):
    tables = publish(spark, target, make_range_df(spark, 0, 30, "old"))
    keys_df = tables.stage(
        tables.located("t").filter("id IN (12, 13)").select("id", FILE_COLUMN)
    )
    with patch("reelmart.sources.tables.matching") as mock_matching:
        tables.replace_matching("t", keys_df, make_range_df(spark, 12, 13, "new"))
    mock_matching.assert_not_called()
    expected = [(i, "new" if i == 12 else "old") for i in range(30) if i != 13]
    assert sorted(tables["t"].select("id", "v").collect()) == expected
