"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from reelmart.plans.star import StoredStar
from reelmart.reports.exploration import (
    PERCENTILES,
    approx_active_customers,
    approx_duration_percentiles,
    approx_heavy_hitters,
)
from tests.support import query_landing, values


@pytest.fixture(params=["sample", "odd", "empty"])
def source(request):
    return request.getfixturevalue(request.param)


def test_active_customers_are_within_five_percent(spark, source):
    exact = query_landing(
        source,
        """
        SELECT ['store_month', 'store', 'month', 'total'][grouping(store_id, month) + 1], store_id, month,
               count(*), count(DISTINCT customer_id)
        FROM (SELECT *, date_trunc('month', rental_date)::DATE AS month FROM loaded_rentals)
        GROUP BY CUBE (store_id, month) HAVING count(*) > 0
        """,
    )
    estimates = {
        row[:3]: row for row in approx_active_customers(spark, source).collect()
    }
    assert len(estimates) == len(exact)
    for *group_key, rental_count, customer_count in exact:
        estimate = estimates[tuple(group_key)]
        assert estimate.total_rentals == rental_count
        assert abs(estimate.active_customers - customer_count) <= max(
            2, 0.05 * customer_count
        )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, source):
    exact = query_landing(
        source,
        """
        SELECT category_name, list_sort(list((epoch_us(return_date) - epoch_us(rental_date)) // 60000000))
        FROM loaded_rentals JOIN films USING (film_id) WHERE return_date >= rental_date GROUP BY category_name
        """,
    )
    estimates = {
        row.category_name: row
        for row in approx_duration_percentiles(spark, source).collect()
    }
    assert len(estimates) == len(exact)
    for category, minutes in exact:
        assert estimates[category].returned_rentals == len(minutes)
        tolerance = 0.002 * len(minutes) + 1
        for name, quantile in PERCENTILES.items():
            value = estimates[category][name]
            min_rank = bisect_left(minutes, value) + 1
            max_rank = bisect_right(minutes, value)
            assert value in minutes
            assert (
                min_rank - tolerance <= quantile * len(minutes) <= max_rank + tolerance
            )


def count_rentals_per_member(landing):
    counts = query_landing(
        landing,
        """
        SELECT 'film', film_id, count(*) FROM loaded_rentals GROUP BY ALL
        UNION ALL SELECT 'customer', customer_id, count(*) FROM loaded_rentals GROUP BY ALL
        """,
    )
    return {(dimension, member): count for dimension, member, count in counts}


def assert_exact_heavy_hitters(result_df, landing):
    exact = count_rentals_per_member(landing)
    total = sum(exact.values()) // 2
    expected = [
        (*member, count, total)
        for member, count in exact.items()
        if count * 10_000 >= total
    ]
    assert values(result_df) == sorted(expected)


def test_heavy_hitters_are_exact_when_every_member_has_a_counter(spark, source):
    assert_exact_heavy_hitters(approx_heavy_hitters(spark, source), source)


def test_heavy_hitters_from_stored_warehouse_use_source_ids(spark, odd, odd_load):
    assert_exact_heavy_hitters(
        approx_heavy_hitters(spark, StoredStar(odd_load.tables)), odd
    )


@pytest.mark.parametrize("one_in", [64, 256])
def test_heavy_hitters_meet_error_bounds_with_fewer_counters_than_members(
    spark, large_sample, one_in
):
    exact = count_rentals_per_member(large_sample)
    threshold = sum(exact.values()) / 2 / one_in
    estimates = {
        row[:2]: row.estimated_rentals
        for row in approx_heavy_hitters(spark, large_sample, one_in).collect()
    }
    assert {
        member for member, count in exact.items() if count >= threshold
    } <= estimates.keys()
    assert all(
        0 <= estimate - exact[member] <= threshold / 2
        for member, estimate in estimates.items()
    )
