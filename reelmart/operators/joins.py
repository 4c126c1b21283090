"""Many-to-one joins that handle data skew from hot keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Sequence
from functools import wraps
from typing import TypeVar
from weakref import WeakKeyDictionary

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.sieve import build_id_bitmap, sieve

# Keys with at least this share of the rows are salted, which caps the number of hot keys at 1 / HOT_KEY_SHARE.
HOT_KEY_SHARE = 0.005
# Approximate size of the input sample used to detect hot keys.
SAMPLE_BYTES = 512 * 1024
# Salt buckets are hash-partitioned across tasks, so many small buckets are needed to balance the load.
SALT_BUCKETS_PER_TASK = 32
# This many block ids are always small enough to collect or broadcast.
MAX_ID_BLOCKS = 1_000_000
# Skip range pruning above this batch-to-table size ratio: the batch would touch too many blocks to justify the pass.
PRUNING_SIZE_RATIO = 0.125
# Maximum number of id ranges pushed down to a scan for comparison with file statistics.
MAX_ID_RANGES = 64
# A bitmap costs a pass over the batch keys, so only build one if they are at most this share of the bytes to filter.
BITMAP_FILTER_RATIO = 0.5

Finding = TypeVar("Finding")


def _memoize_per_dataframe(
    measure: Callable[[DataFrame, Hashable], Finding],
) -> Callable[[DataFrame, Hashable], Finding]:
    """Cache the results of ``measure`` per DataFrame and argument, for the lifetime of the DataFrame object."""
    cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()

    @wraps(measure)
    def wrapper(rows: DataFrame, cache_key: Hashable) -> Finding:
        results = cache.setdefault(rows, {})
        if cache_key not in results:
            results[cache_key] = measure(rows, cache_key)
        return results[cache_key]

    return wrapper


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the size of ``rows`` from Spark's statistics for the files and columns it reads, without running a job.

    Spark estimates a join as the product of its inputs. This caps each plan node at the sum of its children
    instead, which holds for any table built from filters, aggregates and lookup joins.
    """

    def estimate_node_size(node: JavaObject) -> int:
        node_size = int(node.stats().sizeInBytes())
        children = node.children()
        child_sizes = [
            estimate_node_size(children.apply(index))
            for index in range(children.size())
        ]
        return min(node_size, sum(child_sizes)) if child_sizes else node_size

    return estimate_node_size(rows._jdf.queryExecution().optimizedPlan())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold`` by :func:`estimated_bytes`."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return threshold > 0 and (
        int(plan.stats().sizeInBytes()) <= threshold
        or estimate_size_bytes(rows) <= threshold
    )


def salt_buckets_by_key(rows: DataFrame, on: Sequence[str]) -> Column | None:
    """Return the number of salt buckets per join key: proportional to its share for a hot key, otherwise 1.

    A key is hot if it accounts for at least ``HOT_KEY_SHARE`` of a sample of ``rows``. Returns None if there is
    no skew, meaning that even the most frequent key is below one task's share of the sample.

    All id columns are sampled together and cached, because successive lookup joins request them in turn.
    """
    id_keys = tuple((name,) for name in rows.columns if name.endswith("_id"))
    shares = _sample_top_key_shares(
        rows, id_keys if tuple(on) in id_keys else (tuple(on),)
    )[tuple(on)]
    num_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if max(shares.values(), default=0) * num_tasks < 1:
        return None
    buckets = {
        key_hash: math.ceil(share * num_tasks * SALT_BUCKETS_PER_TASK)
        for key_hash, share in shares.items()
        if share >= HOT_KEY_SHARE
    }
    hot_hashes = F.lit(list(buckets)).cast("array<bigint>")
    bucket_counts = F.lit(list(buckets.values())).cast("array<int>")
    key_hash = F.xxhash64(*on)
    return F.when(
        key_hash.isin(list(buckets)),
        F.map_from_arrays(hot_hashes, bucket_counts)[key_hash],
    ).otherwise(1)


@_memoize_per_dataframe
def _sample_top_key_shares(
    rows: DataFrame, keys: tuple[tuple[str, ...], ...]
) -> dict[tuple[str, ...], dict[int, float]]:
    """For each key, map the hashes of its most frequent values to their share of a single sample of ``rows``."""
    keys_df = rows.select(*(name for key in keys for name in key))
    sample_df = keys_df.sample(
        min(1.0, SAMPLE_BYTES / max(estimate_size_bytes(keys_df), 1)), seed=0
    )
    hashes_df = sample_df.select(
        F.posexplode(F.array(*(F.xxhash64(*key) for key in keys))).alias("key", "value")
    )
    counts_df = hashes_df.groupingSets([["key", "value"], []], "key", "value").agg(
        F.count("*").alias("rows")
    )
    top_counts = (
        counts_df.orderBy(F.desc("rows"))
        .limit(int(len(keys) / HOT_KEY_SHARE) + 1)
        .collect()
    )
    shares = {key: {} for key in keys}
    for key_index, value_hash, count in top_counts:
        # The grand total row has a null key and the largest count, so it sorts first.
        if key_index is not None:
            shares[keys[key_index]][value_hash] = count * len(keys) / top_counts[0].rows
    return shares


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_buckets: Column | None,
    spread_by: str,
    how: str,
) -> DataFrame:
    """Join on a salted key, hashing ``spread_by`` to distribute each key's rows across its ``salt_buckets``.

    Only the lookup rows for hot keys are replicated. Each side gets its own shuffle, which adaptive query
    execution (AQE) needs in order to split any remaining skewed partitions.
    """
    if salt_buckets is None:
        return rows.join(lookup_df, list(on), how)
    salted_df = rows.withColumn(
        "_lane", F.pmod(F.xxhash64(spread_by), salt_buckets).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), salt_buckets - 1))
    )
    return salted_df.join(replicated_df, [*on, "_lane"], how).drop("_lane")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must be unique on the join key ``on``.

    Broadcasts ``lookup_df`` if it fits the threshold and uses :func:`salted_join` otherwise. ``spread_by`` is
    the column that distinguishes rows with the same join key; pass ``on`` itself if the key is unique in ``rows``.

    Hot keys are sampled from ``rows``, or from ``profile``, a cheaper DataFrame with a similar key distribution.
    The sample affects only partition balance, never the join result.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), join_keys, how)
    salt_buckets = (
        None
        if spread_by in join_keys
        else salt_buckets_by_key(rows if profile is None else profile, join_keys)
    )
    return salted_join(rows, lookup_df, join_keys, salt_buckets, spread_by, how)


def with_exists_flag(
    rows: DataFrame,
    ids_df: DataFrame,
    flag_col: str,
    *,
    spread_by: str,
    profile: DataFrame,
) -> DataFrame:
    """Add ``flag_col``, true if the row's id exists in ``ids_df``, which must be a single column of distinct ids."""
    (id_col,) = ids_df.columns
    joined_df = lookup_join(
        rows,
        ids_df.withColumn(flag_col, F.lit(True)),
        id_col,
        spread_by=spread_by,
        profile=profile,
    )
    return joined_df.withColumn(flag_col, F.col(flag_col).isNotNull())


def prune_to_batch_keys(table_df: DataFrame, batch: DataFrame, on: str) -> DataFrame:
    """Prefilter a large ``table_df`` by the keys of a smaller ``batch`` to make joining them cheap.

    All matching rows are kept, but non-matching rows may remain. Ids increase over time, so a day's changes fall
    into a few ranges and the scan can skip files and pages outside them. The rest is filtered before any shuffle:
    by the batch keys if they can be broadcast, otherwise by the id blocks they touch (at most ``MAX_ID_BLOCKS``).
    """
    keys_df = batch.select(on)
    if keys_df.dtypes == [(on, "bigint")] and estimate_size_bytes(
        keys_df
    ) <= PRUNING_SIZE_RATIO * estimate_size_bytes(table_df.select(on)):
        range_filter, shift = _build_id_range_filter(batch, on)
        table_df = table_df.filter(range_filter)
        if not fits_broadcast(table_df) and not fits_broadcast(keys_df):
            block_id = F.shiftright(on, shift).alias("_block")
            batch_blocks_df = F.broadcast(keys_df.select(block_id).distinct())
            return (
                table_df.select("*", block_id)
                .join(batch_blocks_df, "_block", "left_semi")
                .drop("_block")
            )
    if fits_broadcast(table_df) or not fits_broadcast(keys_df):
        return table_df
    return table_df.join(F.broadcast(keys_df), on, "left_semi")


@_memoize_per_dataframe
def _build_id_range_filter(batch: DataFrame, on: str) -> tuple[str, int]:
    """Return a SQL range predicate covering the batch ids, and a bit shift giving at most ``MAX_ID_BLOCKS`` blocks."""
    for shift in range(0, 64, 8):
        grouped_by_block = batch.filter(F.col(on).isNotNull()).groupBy(
            F.shiftright(on, shift)
        )
        block_bounds = (
            grouped_by_block.agg(F.min(on).alias("low"), F.max(on).alias("high"))
            .limit(MAX_ID_BLOCKS + 1)
            .toArrow()
        )
        if len(block_bounds) <= MAX_ID_BLOCKS:
            break
    if not len(block_bounds):
        return "false", shift
    lows, highs = (np.sort(block_bounds[bound].to_numpy()) for bound in ("low", "high"))
    widest_gaps = np.sort(
        np.argsort((lows[1:] - highs[:-1]).view(np.uint64))[1 - MAX_ID_RANGES :]
    )
    ranges = zip(
        lows[np.append(0, widest_gaps + 1)],
        highs[np.append(widest_gaps, -1)],
        strict=True,
    )
    return (
        " OR ".join(
            f"(`{on}` >= {low}L AND `{on}` <= {high}L)" for low, high in ranges
        ),
        shift,
    )


def prune_with_bitmap(table_df: DataFrame, batch: DataFrame, on: str) -> DataFrame:
    """Extend :func:`prune_to_batch_keys` with a bitmap filter for scattered ids that are too many to broadcast.

    Building the bitmap takes an extra pass over ``batch``, so it should be cheap to read.
    """
    keys_df = batch.select(on)
    pruned_df = prune_to_batch_keys(table_df, batch, on)
    if (
        not keys_df.dtypes == table_df.select(on).dtypes == [(on, "bigint")]
        or fits_broadcast(keys_df)
        or fits_broadcast(table_df)
    ):
        return pruned_df
    if estimate_size_bytes(keys_df) > BITMAP_FILTER_RATIO * estimate_size_bytes(
        table_df
    ):
        return pruned_df
    candidates_df, _ = sieve(pruned_df, build_id_bitmap(keys_df, on), on)
    return candidates_df


def matching(table_df: DataFrame, batch: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of the stored ``table_df`` whose ``on`` values occur in ``batch`` (a pruned left semi join)."""
    return prune_with_bitmap(table_df, batch, on[0]).join(
        batch.select(*on).distinct(), list(on), "left_semi"
    )
