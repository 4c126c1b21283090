"""Shuffle partition sizing based on input size.

Adaptive query execution (AQE) sizes tasks by compressed bytes. That works for joins, but not for operations with a
much larger memory footprint, such as grouping narrow rows by a nearly unique id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.joins import estimate_size_bytes

# Target size of a small task, as a fraction of the advisory partition size.
SMALL_TASK_SHARE = 1 / 8
# Maximum tasks per configured shuffle partition, since every task adds a shuffle block to each map output.
TASKS_PER_PARTITION = 32
# An estimate at or above this means that Spark has no size statistics for the input.
UNKNOWN_SIZE_BYTES = 2**56


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )


def estimate_small_task_count(df: DataFrame) -> int | None:
    """Estimate how many small tasks ``df`` needs; None if its size is unknown or the default tasks are small enough."""
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = int(
        size_bytes / (SMALL_TASK_SHARE * get_advisory_partition_bytes(spark))
    )
    if size_bytes >= UNKNOWN_SIZE_BYTES or num_tasks <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return None
    return min(num_tasks, TASKS_PER_PARTITION * shuffle_partitions)
