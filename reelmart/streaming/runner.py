"""Read landed files as a stream, then merge and publish each micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.files import new_scratch_path
from reelmart.sources.landing import landed_name, get_source_schema
from reelmart.sources.tables import TableSet

MergeFunction = Callable[..., object]

# By default, Spark skips files that are more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


def read_source_stream(
    spark: SparkSession, source: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table's files as a stream using its declared schema."""
    reader = spark.readStream.schema(get_source_schema(table)).option(
        "maxFileAge", MAX_FILE_AGE
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob pattern to match the table whether it was landed as a single file or a directory.
    return reader.parquet(f"{source}/{{{landed_name(table)}.parquet}}")


def merge_stream(
    stream: DataFrame,
    merge_fn: MergeFunction,
    target: str | None,
    result_table: str,
    quarantine_table: str | None = None,
) -> DataFrame:
    """Merge all available data into the tables at ``target`` and return ``result_table``.

    Each micro-batch is published before Spark commits it to the checkpoint. A failure in between replays the batch,
    so ``merge_fn`` must be idempotent. Rows in ``quarantine_table`` are retried first, with ``waiting=True``:
    none of them has been loaded, so ``merge_fn`` can skip scanning the loaded data for their scattered ids.
    """
    spark = stream.sparkSession
    target = target or new_scratch_path(spark, result_table)

    def process_batch(
        batch: DataFrame, _batch_id: int | None = None, **merge_kwargs: bool
    ) -> None:
        tables = TableSet.open(spark, target)
        # Staging reads the batch back in the caller's session, so it has size statistics and can be reused.
        merge_fn(tables, tables.stage(batch), **merge_kwargs)
        tables.publish()

    existing_tables = TableSet.open(spark, target)
    if (
        quarantine_table in existing_tables
        and not existing_tables[quarantine_table].isEmpty()
    ):
        process_batch(
            existing_tables[quarantine_table].select(*stream.columns), waiting=True
        )

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{target}/_checkpoints/{result_table}"
    )
    writer.trigger(availableNow=True).start().awaitTermination()

    if result_table not in TableSet.open(spark, target):
        process_batch(
            spark.range(0).select(
                *(
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in stream.schema
                )
            )
        )
    return TableSet.open(spark, target)[result_table]
