"""Small-file I/O and scratch storage on any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, directory)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a UTF-8 file into a string."""
    fs, path = _resolve_hadoop_path(spark, file_path)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, file_path: str, text: str) -> None:
    """Create a text file atomically, raising ``FileExistsError`` rather than overwriting an existing file."""
    fs, path = _resolve_hadoop_path(spark, file_path)
    temp_path = path.suffix(f".pending-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        fs.delete(temp_path, False)
        raise FileExistsError(file_path)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="reelmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/reelmart/{prefix}-{uuid.uuid4().hex}"


class ScratchSpace:
    """Materializes intermediate results in the shared directory so they are computed once and survive executor loss.

    Each instance uses its own unique subdirectory, so clearing it cannot delete unrelated data.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder: str | None = None
        self._name = f"scratch-{uuid.uuid4().hex}"

    def keep(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Write ``rows`` to Parquet and read them back to truncate lineage. Uses the session's codec by default."""
        self._folder = f"{get_shared_dir(self._spark)}/reelmart/{self._name}"
        path = f"{self._folder}/{uuid.uuid4().hex}"
        # Most columns here are ids and timestamps, which do not benefit from dictionary encoding.
        rows.write.option("parquet.enable.dictionary", False).parquet(
            path, compression=compression
        )
        return self._spark.read.schema(rows.schema).parquet(path)

    def clear(self) -> None:
        """Delete all results materialized by this instance."""
        if self._folder is not None:
            fs, path = _resolve_hadoop_path(self._spark, self._folder)
            fs.delete(path, True)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.clear()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory, leaving the files in place for the caller to read later."""
    return ScratchSpace(rows.sparkSession).keep(rows)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of an iterative job with a reliable checkpoint."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a local, HDFS or object-store location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
