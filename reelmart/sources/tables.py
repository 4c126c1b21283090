"""Versioned sets of Parquet tables that are published atomically.

Each write goes to a new directory, and a versioned JSON manifest lists the paths that make up each table.
Readers use the latest manifest, so partial loads are never visible, interrupted jobs are harmless, and earlier
versions can be restored. Published data is never overwritten or deleted. Only one writer at a time is supported.

    <root>/_versions/0000000003.json
    <root>/_refused/<time>-<id>.json
    <root>/<table>/write_id=<id>/[<partition>=<value>/]part-*.parquet
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.files import (
    ScratchSpace,
    create_text_file,
    list_directory,
    new_scratch_path,
    read_text,
)
from reelmart.operators.joins import estimate_size_bytes, matching
from reelmart.operators.sizing import get_advisory_partition_bytes

VERSIONS_DIR = "_versions"
REJECTED_DIR = "_refused"
WRITE_ID = "write_id"
FILE_COLUMN = "_file"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# An estimated file count above this limit means that Spark does not know the size of the DataFrame.
MAX_RANGES = 10_000_000
# Key maps and other lookup tables have at most this many columns.
NARROW_TABLE_MAX_COLUMNS = 4


@dataclass(frozen=True)
class TableLayout:
    """Physical layout of a table: one directory per partition value, sorted by the clustering columns."""

    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()

    def arrange(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort ``df`` for evenly sized, non-overlapping files, as many per directory as needed."""
        return self.sort(self.cut(df))

    def cut(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into evenly sized, non-overlapping ranges.

        Sampling the range boundaries means the last stage of ``df`` runs twice. Ending ``cluster_by`` with the
        row id lets a hot key span multiple partitions.
        """
        if not self.order:
            return df
        spark = df.sparkSession
        num_files = estimate_size_bytes(df) // get_advisory_partition_bytes(spark)
        # AQE coalesces range partitions but never splits them, so large tables need an explicit partition count.
        count_args = (
            [num_files]
            if int(spark.conf.get("spark.sql.shuffle.partitions"))
            < num_files
            <= MAX_RANGES
            else []
        )
        return df.repartitionByRange(*count_args, *self.order)

    def sort(self, df: DataFrame) -> DataFrame:
        """Sort within partitions, which keeps rows copied from clustered files in order without a shuffle."""
        return df.sortWithinPartitions(*self.order) if self.order else df

    @property
    def order(self) -> list[str]:
        """The table's sort columns."""
        return [*self.partition_by, *self.cluster_by]


@dataclass(frozen=True)
class _ManifestEntry:
    schema: str
    layout: TableLayout
    paths: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, layout: TableLayout, paths: Sequence[str] = ()
    ) -> _ManifestEntry:
        return cls(df.schema.toNullable().toDDL(), layout, paths)


class TableSet:
    """A snapshot of the tables under ``root``. Changes are not visible to other readers until :meth:`publish`."""

    def __init__(
        self, spark: SparkSession, root: str, manifest_json: str | None = None
    ) -> None:
        manifest = json.loads(manifest_json) if manifest_json else {}
        self.spark = spark
        self.root = root.rstrip("/")
        self.version: int = manifest.get("version", 0)
        self.properties: dict[str, str] = manifest.get("properties", {})
        self._previous: int = manifest.get("previous", 0)
        self._entries = {
            name: _ManifestEntry(
                entry["schema"], TableLayout(**entry["layout"]), entry["paths"]
            )
            for name, entry in manifest.get("tables", {}).items()
        }
        self._frames: dict[str, DataFrame] = {}
        self._scratch = ScratchSpace(spark)

    @classmethod
    def open(
        cls, spark: SparkSession, root: str | None = None, version: int | None = None
    ) -> TableSet:
        """Open the given or latest published version. Without ``root``, create an empty set in shared scratch space."""
        if root is None:
            return cls(spark, new_scratch_path(spark, "tables"))
        if version is None:
            version = get_latest_version(spark, root)
        manifest_json = (
            read_text(spark, _version_file_path(root, version)) if version else None
        )
        return cls(spark, root, manifest_json)

    @classmethod
    def refused(cls, spark: SparkSession, root: str) -> list[TableSet]:
        """Return the rejected snapshots for inspection, oldest first."""
        names = [
            name
            for name in list_directory(spark, f"{root}/{REJECTED_DIR}")
            if name.endswith(".json")
        ]
        return [
            cls(spark, root, read_text(spark, f"{root}/{REJECTED_DIR}/{name}"))
            for name in names
        ]

    @property
    def names(self) -> list[str]:
        """The sorted names of the tables in the set."""
        return sorted(self._entries)

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._entries:
            raise KeyError(f"{self.root} has no table {name}")
        if name not in self._frames:
            self._frames[name] = self._read(name, self._entries[name])
        return self._frames[name]

    def located(self, name: str) -> DataFrame:
        """Return a table with each row's file path in ``FILE_COLUMN``.

        Paths are relative to the table directory and are only valid until the table is modified.
        """
        prefix = f"{WRITE_ID}="
        relative_path = F.concat(
            F.lit(prefix), F.substring_index("_metadata.file_path", prefix, -1)
        )
        return self[name].withColumn(FILE_COLUMN, relative_path)

    def register_views(self, names: Iterable[str]) -> None:
        """Register the named tables as temporary views, skipping any that do not exist."""
        for name in names:
            if name in self:
                self[name].createOrReplaceTempView(name)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result, which is retained until the set is published or rejected."""
        return self._scratch.keep(df, _choose_compression_codec(df))

    def write(
        self, name: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> None:
        """Create or overwrite a table with ``df``."""
        self._add(name, _ManifestEntry.of(df, layout), df)

    def write_except(
        self,
        name: str,
        df: DataFrame,
        layout: TableLayout,
        exclusion_column: str,
        finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Write rows where ``exclusion_column`` is null to a partitioned table and return the excluded rows.

        Excluded rows are routed to the null partition in the same pass, so ``df`` is computed only once. All other
        rows must have a non-null partition value. ``finalize`` converts rows to the output schema after the shuffle,
        which avoids shuffling derived columns. It must not modify ``exclusion_column`` or the layout columns.
        """
        (partition_column,) = layout.partition_by
        routed_df = df.withColumn(
            partition_column,
            F.when(F.col(exclusion_column).isNull(), F.col(partition_column)),
        )
        df = finalize(layout.cut(routed_df))
        path = self._write_files(name, layout.sort(df), layout)
        dirs = {
            f"{path}/{child}"
            for child in list_directory(self.spark, f"{self.root}/{name}/{path}")
            if "=" in child
        }
        excluded_dirs = dirs & {f"{path}/{partition_column}={NULL_PARTITION}"}
        self._enter(
            name,
            _ManifestEntry.of(
                df.drop(exclusion_column), layout, sorted(dirs - excluded_dirs)
            ),
        )
        return self._read(name, _ManifestEntry.of(df, layout, sorted(excluded_dirs)))

    def append(
        self, name: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> None:
        """Append ``df`` to a table, matching columns by name. ``layout`` only applies if the table is new."""
        if name in self:
            self._add(name, self._entries[name], df.to(self[name].schema))
        else:
            self.write(name, df, layout)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        layout: TableLayout = TableLayout(),
    ) -> None:
        """Upsert ``df`` into a table, replacing all existing rows that match on ``key_columns``.

        ``df`` is evaluated more than once, so stage it first if it is expensive to compute.
        """
        if name not in self or not df.isEmpty():
            self.replace_matching(name, df.select(*key_columns), df, layout)

    def replace_matching(
        self,
        name: str,
        keys_df: DataFrame,
        df: DataFrame,
        layout: TableLayout = TableLayout(),
    ) -> None:
        """Delete existing rows that match ``keys_df`` and insert ``df``, rewriting only the affected files.

        If ``keys_df`` includes ``FILE_COLUMN`` from :meth:`located`, the table scan to find those files is skipped.
        """
        if name not in self:
            self.write(name, df, layout)
            return
        existing_df = self[name]
        entry = self._entries[name]
        join_keys = keys_df.drop(FILE_COLUMN).columns
        matched_df = (
            keys_df
            if FILE_COLUMN in keys_df.columns
            else matching(
                self.located(name).select(*join_keys, FILE_COLUMN), keys_df, join_keys
            )
        )
        affected_files = sorted(
            unquote(file)
            for (file,) in matched_df.select(FILE_COLUMN).distinct().collect()
        )
        if not affected_files:
            self.append(name, df)
            return
        retained_df = self._read(name, replace(entry, paths=affected_files)).join(
            keys_df, join_keys, "left_anti"
        )
        merged_df = retained_df.unionByName(df.to(existing_df.schema)).select(
            *existing_df.columns
        )
        self._add(
            name,
            replace(entry, paths=self._paths_without(name, affected_files)),
            merged_df,
        )

    def compact(self, name: str) -> None:
        """Compact the small files left by incremental loads, restoring the table's global sort order."""
        entry = self._entries[name]
        self._add(
            name,
            replace(entry, paths=[]),
            self[name] if entry.layout.order else self[name].hint("rebalance"),
        )

    def drop(self, *names: str) -> None:
        """Drop tables from the next published version. Their files are retained for earlier versions."""
        for name in names:
            self._entries.pop(name, None)
            self._frames.pop(name, None)

    def publish(self) -> None:
        """Commit all changes atomically. Fails if another job has published in the meantime."""
        self._publish_as(self.version + 1, previous=self.version)

    def refuse(self, reason: str) -> None:
        """Reject this snapshot and save it for inspection. Readers still see the last published version."""
        self.properties["refused_because"] = reason
        name = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}.json"
        create_text_file(
            self.spark,
            f"{self.root}/{REJECTED_DIR}/{name}",
            self._listing(self.version, self._previous),
        )
        self._scratch.clear()

    def roll_back(self) -> TableSet:
        """Republish the previous snapshot as a new version and return it. Repeated rollbacks go further back."""
        if not self._previous:
            raise ValueError(f"{self.root} has no earlier published state")
        restored = TableSet.open(self.spark, self.root, self._previous)
        restored._publish_as(self.version + 1, previous=restored._previous)
        return restored

    def _read(self, name: str, entry: _ManifestEntry) -> DataFrame:
        table_dir = f"{self.root}/{name}"
        reader = self.spark.read.schema(f"{entry.schema}, {WRITE_ID} string").option(
            "basePath", table_dir
        )
        return reader.parquet(*(f"{table_dir}/{path}" for path in entry.paths)).drop(
            WRITE_ID
        )

    def _paths_without(self, name: str, files: Sequence[str]) -> list[str]:
        """Return a table's paths excluding ``files``. Only directories containing those files are listed and expanded."""
        excluded_files = set(files)
        affected_dirs = {
            str(parent) for file in files for parent in PurePosixPath(file).parents
        }
        pending_paths = list(self._entries[name].paths)
        retained_paths = []
        while pending_paths:
            path = pending_paths.pop()
            if path in affected_dirs:
                children = list_directory(self.spark, f"{self.root}/{name}/{path}")
                pending_paths += [
                    f"{path}/{child}"
                    for child in children
                    if not child.startswith(("_", "."))
                ]
            elif path not in excluded_files:
                retained_paths.append(path)
        return sorted(retained_paths)

    def _add(self, name: str, entry: _ManifestEntry, df: DataFrame) -> None:
        path = self._write_files(name, entry.layout.arrange(df), entry.layout)
        self._enter(name, replace(entry, paths=[*entry.paths, path]))

    def _write_files(
        self, name: str, clustered_df: DataFrame, layout: TableLayout
    ) -> str:
        path = f"{WRITE_ID}={uuid.uuid4().hex}"
        writer = clustered_df.write.partitionBy(*layout.partition_by)
        writer.parquet(
            f"{self.root}/{name}/{path}",
            compression=_choose_compression_codec(clustered_df),
        )
        return path

    def _enter(self, name: str, entry: _ManifestEntry) -> None:
        self._entries[name] = entry
        self._frames.pop(name, None)

    def _listing(self, version: int, previous: int) -> str:
        tables = {name: asdict(entry) for name, entry in sorted(self._entries.items())}
        manifest = {
            "version": version,
            "previous": previous,
            "properties": self.properties,
            "tables": tables,
        }
        return json.dumps(manifest, indent=1)

    def _publish_as(self, version: int, previous: int) -> None:
        create_text_file(
            self.spark,
            _version_file_path(self.root, version),
            self._listing(version, previous),
        )
        self.version, self._previous = version, previous
        self._scratch.clear()


def get_latest_version(spark: SparkSession, root: str) -> int:
    """Return the latest version number published under ``root``, or 0 if there is none."""
    names = list_directory(spark, f"{root}/{VERSIONS_DIR}")
    return max(
        (int(name.removesuffix(".json")) for name in names if name.endswith(".json")),
        default=0,
    )


def _choose_compression_codec(df: DataFrame) -> str | None:
    """Choose Zstandard for wide tables, unless the session configures a codec.

    Narrow tables keep Spark's default. Broadcast decisions are based on file size, and highly compressed ids would
    make Spark underestimate the memory required.
    """
    is_wide = len(df.columns) > NARROW_TABLE_MAX_COLUMNS
    return (
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
        if is_wide
        else None
    )


def _version_file_path(root: str, version: int) -> str:
    return f"{root}/{VERSIONS_DIR}/{version:010d}.json"
