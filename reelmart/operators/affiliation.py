"""Operators on an affiliation network, in which two members have one edge for every group they share.

A group of n members implies n * (n - 1) edges, so the edges are never built. Everything is computed from the
memberships, a materialized table of distinct ``group`` and ``member`` ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.files import ScratchSpace, checkpoint, materialize
from reelmart.functions.numbers import null_to_zero
from reelmart.operators.joins import (
    fits_broadcast,
    salt_buckets_by_key,
    lookup_join,
    salted_join,
)
from reelmart.operators.numbering import with_row_numbers

ITERATIONS_PER_CHECKPOINT = 4
# Each group's bitmap is split into salt buckets of about this many members to spread large groups across tasks.
MEMBERS_PER_SALT_BUCKET = 256


def with_group_sizes(memberships_df: DataFrame) -> DataFrame:
    """Add the group ``size`` to each membership, drop single-member groups and materialize the result for reuse."""
    memberships_df = materialize(memberships_df.toDF("group", "member"))
    sizes_df = (
        memberships_df.groupBy("group")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    return materialize(
        lookup_join(memberships_df, sizes_df, "group", spread_by="member", how="inner")
    )


def count_distinct_neighbors(memberships_df: DataFrame) -> DataFrame:
    """Return each non-isolated ``member`` with its exact number of distinct neighbors as ``partners``.

    A member's core is its largest group plus any other group larger than one salt bucket. Each distinct core is
    counted once, so the union of large overlapping groups is not recomputed for every member. Unions are computed
    on bitmaps over dense member indexes, with 64 bits per row.
    """
    large_groups = F.sort_array(
        F.collect_list(
            F.when(F.col("size") > MEMBERS_PER_SALT_BUCKET, F.struct("size", "group"))
        ),
        False,
    )
    core_groups = F.array_union(F.array(F.max(F.struct("size", "group"))), large_groups)
    with ScratchSpace(memberships_df.sparkSession) as scratch:
        members_df = scratch.keep(
            memberships_df.groupBy("member").agg(core_groups.alias("core"))
        )
        indexed_df = scratch.keep(
            lookup_join(
                memberships_df,
                with_row_numbers(members_df, "member", "place"),
                "member",
                spread_by="group",
            )
        )
        grouped_by_word = indexed_df.groupBy(
            "group", "size", F.shiftright("place", 6).alias("word")
        )
        bitmaps_df = scratch.keep(
            grouped_by_word.agg(
                F.bit_or(F.expr("shiftleft(1L, CAST(place & 63 AS INT))")).alias("bits")
            )
        )

        cores_df = members_df.select("core").distinct()
        core = F.col("core")
        other_core_groups_df = cores_df.select(
            "core",
            F.slice(core, 1, 1).alias("counted"),
            F.inline(F.slice(core, 2, F.size(core))),
        )
        core_sizes_df = cores_df.join(
            _count_remaining_members(other_core_groups_df, "core", bitmaps_df),
            "core",
            "left",
        )
        core_sizes_df = scratch.keep(
            core_sizes_df.select(
                "core", (core[0]["size"] + null_to_zero("beyond")).alias("core_size")
            )
        )
        non_core_df = indexed_df.filter(
            ~F.array_contains("core.group", F.col("group"))
        ).withColumnRenamed("core", "counted")
        counts_df = lookup_join(members_df, core_sizes_df, "core", spread_by="member")
        counts_df = counts_df.join(
            _count_remaining_members(non_core_df, "member", bitmaps_df),
            "member",
            "left",
        )
        return materialize(
            counts_df.select(
                "member",
                (F.col("core_size") - 1 + null_to_zero("beyond")).alias("partners"),
            )
        )


def _count_remaining_members(
    groups_df: DataFrame, key: str, bitmaps_df: DataFrame
) -> DataFrame:
    """For each ``key``, count as ``beyond`` the distinct members of its groups that are in no ``counted`` group."""
    num_buckets = F.ceil(F.col("size") / MEMBERS_PER_SALT_BUCKET)
    salted_df = groups_df.select(
        key,
        "counted",
        "group",
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("lane"),
    )
    merged_bitmaps_df = (
        salted_df.join(
            bitmaps_df.withColumn("lane", F.pmod(F.xxhash64("word"), num_buckets)),
            ["group", "lane"],
        )
        .groupBy(key, "counted", "word")
        .agg(F.bit_or("bits").alias("reached"))
    )
    new_bits = F.col("reached").bitwiseAND(
        F.bitwise_not(null_to_zero(F.bit_or("bits")))
    )
    return (
        merged_bitmaps_df.withColumn("group", F.explode("counted.group"))
        .join(bitmaps_df, ["group", "word"], "left")
        .groupBy(key, "word", "reached")
        .agg(F.bit_count(new_bits).alias("beyond"))
        .groupBy(key)
        .agg(F.sum("beyond").alias("beyond"))
    )


def page_rank(
    memberships_df: DataFrame, num_nodes: int, iterations: int, damping: float
) -> tuple[DataFrame, float]:
    """Compute weighted PageRank, returning a ``score`` per non-isolated ``member`` and the score of isolated ones.

    Each member sends its score divided by its weighted degree to each of its groups, and receives each group's
    total minus its own contribution. The subtraction is modeled as a private group per member, so an iteration
    is two sparse matrix-vector products over the memberships. Isolated (dangling) members distribute their score
    evenly over all ``num_nodes`` members. They all have the same score, so it is tracked as a scalar.
    """
    with ScratchSpace(memberships_df.sparkSession) as scratch:
        degrees_df = scratch.keep(
            memberships_df.groupBy("member").agg(
                F.sum(F.col("size") - 1).alias("links"), F.count("*").alias("groups")
            )
        )
        shared_edges_df = lookup_join(
            memberships_df, degrees_df, "member", spread_by="group", how="inner"
        ).selectExpr(
            "member",
            "group",
            "false AS private",
            "1D / links AS outward",
            "1D AS inward",
        )
        private_edges_df = degrees_df.selectExpr(
            "member", "member", "true", "1D / links", "CAST(-groups AS DOUBLE)"
        )
        edges_df = scratch.keep(shared_edges_df.union(private_edges_df))
        propagate_to_groups = _build_score_propagator(
            edges_df, ["member"], ["group", "private"], "outward"
        )
        propagate_to_members = _build_score_propagator(
            edges_df, ["group", "private"], ["member"], "inward"
        )

        uniform_score = 1 / max(num_nodes, 1)
        num_isolated, isolated_score = num_nodes - degrees_df.count(), uniform_score
        scores_df = degrees_df.select("member", F.lit(uniform_score).alias("score"))
        for iteration in range(iterations):
            if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
                scores_df = checkpoint(scores_df)
            isolated_score = (
                (1 - damping) * uniform_score
                + damping * num_isolated * isolated_score * uniform_score
            )
            scores_df = propagate_to_members(propagate_to_groups(scores_df)).withColumn(
                "score", isolated_score + damping * F.col("score")
            )
        return materialize(scores_df), isolated_score


def _build_score_propagator(
    edges_df: DataFrame,
    source_keys: Sequence[str],
    target_keys: Sequence[str],
    weight_col: str,
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that propagates each source's ``score`` along the weighted edges and sums it per target."""
    can_broadcast = fits_broadcast(edges_df)
    salt_buckets = None if can_broadcast else salt_buckets_by_key(edges_df, source_keys)

    def propagate(scores_df: DataFrame) -> DataFrame:
        if can_broadcast:
            joined_df = scores_df.join(F.broadcast(edges_df), list(source_keys))
        else:
            joined_df = salted_join(
                edges_df, scores_df, source_keys, salt_buckets, target_keys[0], "inner"
            )
        return joined_df.groupBy(*target_keys).agg(
            F.sum(F.col("score") * F.col(weight_col)).alias("score")
        )

    return propagate
