"""Tests for the graph operators against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from reelmart.files import materialize
from reelmart.mining.networks import actor_influence
from reelmart.operators.affiliation import count_distinct_neighbors, with_group_sizes
from reelmart.operators.components import connected_components
from reelmart.operators.cooccurrence import find_frequent_pairs
from tests.support import query_landing, values


def find_connected_components(pairs):
    groups = defaultdict(set)
    for group, member in pairs:
        groups[group].add(member)
    return groups


def table(spark, rows, schema):
    return materialize(spark.createDataFrame(list(rows), schema))


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (2**62, 2**62 + 1),
        (5000, 5000),
    ]
    components_df = connected_components(
        table(spark, edges + edges[:5], "x bigint, y bigint")
    )
    members = find_connected_components(values(components_df, "component", "node"))
    assert sorted(members.values(), key=min) == [
        set(chain),
        set(range(1000, 1200)),
        {2**62, 2**62 + 1},
    ]


@pytest.mark.parametrize("block_size", [2, 5, 64])
def test_frequent_pairs_are_exact_for_any_block_size(spark, block_size):
    rng = random.Random(block_size)
    baskets = [
        rng.sample(range(-5, 35), size)
        for size in [40, 25, 25, 12, 6, 6, *[1, 2, 3, 4] * 8]
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = (
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    )
    pairs_df = find_frequent_pairs(
        table(spark, rows, "basket int, item bigint"), block_size
    )
    assert values(pairs_df) == sorted(
        (*pair, count) for pair, count in counts.items() if count >= 2
    )


def test_frequent_pairs_avoid_pair_explosion_for_large_basket(spark):
    large_df = spark.range(300_000).select(
        F.lit(0).alias("basket"), F.col("id").alias("item")
    )
    small_df = spark.createDataFrame([(1, 5), (1, 6), (2, 7), (2, -1)], large_df.schema)
    assert values(find_frequent_pairs(materialize(large_df.union(small_df)))) == [
        (5, 6, 2)
    ]


def test_neighbor_counts_match_union_of_groups(spark, any_size):
    rng = random.Random(1)
    member_ids = [*range(-70, 700), 2**62, 2**62 + 1]
    groups = [
        rng.sample(member_ids, size) for size in [600, 300, 300, 40, *[1, 2, 5] * 20]
    ]
    neighborhoods = defaultdict(set)
    for group in groups:
        for member in group:
            neighborhoods[member].update(group)
    rows = (
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    )
    counts_df = count_distinct_neighbors(
        with_group_sizes(table(spark, rows, "film bigint, actor bigint"))
    )
    assert dict(values(counts_df)) == {
        member: len(neighborhood) - 1
        for member, neighborhood in neighborhoods.items()
        if len(neighborhood) > 1
    }


def test_neighbor_counts_avoid_pair_explosion_for_large_group(spark):
    large_df = spark.range(300_000).select(
        F.lit(0).cast("bigint").alias("film"), (F.col("id") * 1000).alias("actor")
    )
    small_df = spark.createDataFrame([(1, 0), (1, 1000), (1, 1)], large_df.schema)
    counts_df = (
        count_distinct_neighbors(with_group_sizes(large_df.union(small_df)))
        .groupBy("partners")
        .count()
    )
    assert values(counts_df) == [(2, 1), (299_999, 299_998), (300_000, 2)]


def test_large_overlapping_groups_are_unioned_once(spark):
    def make_film_cast(film_id, start, end):
        return spark.range(start, end).select(
            F.lit(film_id).alias("film"), (F.col("id") * 1000).alias("actor")
        )

    casts_df = (
        make_film_cast(1, 0, 200_000)
        .union(make_film_cast(2, 100_000, 290_000))
        .union(make_film_cast(3, 199_999, 200_001))
        .union(make_film_cast(4, -1, 1))
    )
    counts_df = (
        count_distinct_neighbors(with_group_sizes(casts_df)).groupBy("partners").count()
    )
    assert values(counts_df) == [
        (1, 1),
        (189_999, 90_000),
        (199_999, 99_999),
        (200_000, 1),
        (289_999, 100_000),
    ]


def compute_reference_influence(landing, iterations):
    actors = [
        actor for (actor,) in query_landing(landing, "SELECT actor_id FROM src_actor")
    ]
    adjacency = {actor: Counter() for actor in actors}
    for cast in find_connected_components(
        query_landing(landing, "SELECT film_id, actor_id FROM casts")
    ).values():
        for actor, co_star in permutations(cast, 2):
            adjacency[actor][co_star] += 1
    scores = dict.fromkeys(actors, 1 / len(actors))
    for _ in range(iterations):
        contributions = Counter()
        for actor, score in scores.items():
            weights = adjacency[actor] or Counter(actors)
            for neighbor, weight in weights.items():
                contributions[neighbor] += score * weight / weights.total()
        scores = {
            actor: 0.15 / len(actors) + 0.85 * contributions[actor] for actor in actors
        }
    return {actor: len(adjacency[actor]) for actor in actors}, scores


def assert_influence(spark, landing, iterations):
    expected_co_stars, expected_scores = compute_reference_influence(
        landing, iterations
    )
    actual = actor_influence(spark, landing, iterations).collect()
    assert {row.actor_id: row.co_stars for row in actual} == expected_co_stars
    assert {row.actor_id: row.influence for row in actual} == pytest.approx(
        expected_scores, rel=1e-10
    )
    assert sum(row.influence for row in actual) == pytest.approx(1)


@pytest.mark.parametrize("source", ["sample", "odd"])
def test_actor_influence_matches_pagerank_on_explicit_edges(spark, request, source):
    assert_influence(spark, request.getfixturevalue(source), iterations=20)


def test_actor_influence_without_broadcasts(spark, odd, no_broadcast):
    assert_influence(spark, odd, iterations=5)


def test_actor_influence_without_actors(spark, empty):
    assert actor_influence(spark, empty, iterations=1).isEmpty()
