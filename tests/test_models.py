"""Tests for the ML models: holdout-year accuracy, data leakage and degenerate inputs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart.mining.film_groups import by_category
from reelmart.mining.forecast import revenue_forecast
from reelmart.mining.lateness import late_return_risk
from reelmart.mining.recommendations import PRIOR_FILMS, film_recommendations
from reelmart.mining.segments import customer_segments
from reelmart.plans.star import SourceStarSchema, StoredStar
from reelmart.sources.landing import Sources
from tests.landings import write_landing, make_minimal_tables, make_row
from tests.support import query_landing, values


def with_final_year_changed(spark, landing, table, column, value_expr):
    """Build a star schema from the landing data, overriding one column in the 2010 rentals or payments."""
    sources = Sources.open(spark, landing)
    modified_col = F.when(
        F.year(f"{table}_date") == 2010, F.expr(value_expr)
    ).otherwise(F.col(column))
    return SourceStarSchema(
        sources.replacing(**{table: sources[table].withColumn(column, modified_col)})
    )


@pytest.mark.parametrize(
    "model",
    [customer_segments, late_return_risk, revenue_forecast, film_recommendations],
)
def test_empty_input_returns_no_predictions(spark, empty, model):
    assert model(spark, empty).isEmpty()


def test_segments_are_compact_and_ordered_by_spend(spark, sample):
    customers = customer_segments(spark, sample).collect()
    assert sorted(customer[:4] for customer in customers) == query_landing(
        sample,
        """
        SELECT customer_id, DATE '2011-01-01' - max(rental_date)::DATE, count(*),
               (SELECT greatest(sum(paid), 0) FROM loaded_payments p WHERE p.customer_id = r.customer_id)
        FROM loaded_rentals r GROUP BY customer_id ORDER BY customer_id
        """,
    )
    features = np.log1p(
        np.array([customer[1:4] for customer in customers], dtype=float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([customer.segment for customer in customers])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_identical_customers_share_a_segment(spark, landing):
    tables = make_minimal_tables(
        customer=[make_row("customer", i) for i in range(3)],
        rental=[make_row("rental", i, customer_id=i) for i in range(3)],
        payment=[make_row("payment", 1, amount="-5")],
    )
    assert (
        values(
            customer_segments(spark, write_landing(landing, **tables)),
            "total_spent",
            "segment",
        )
        == [(0, 0)] * 3
    )


@pytest.mark.parametrize("customers", [1, 3])
def test_one_segment_per_customer_when_fewer_customers_than_segments(
    spark, landing, customers
):
    tables = make_minimal_tables(
        customer=[make_row("customer", i) for i in range(customers)],
        rental=[make_row("rental", i, customer_id=i) for i in range(customers)],
        payment=[
            make_row("payment", i, customer_id=i, rental_id=i, amount=str(i))
            for i in range(customers)
        ],
    )
    segments = values(
        customer_segments(spark, write_landing(landing, **tables)),
        "customer_id",
        "segment",
    )
    assert segments == [(i, i) for i in range(customers)]


def test_late_return_risk_outperforms_customer_late_rate_baseline(spark, sample):
    baseline = query_landing(
        sample,
        """
        SELECT rental_id, is_late, coalesce(late / returns, (
            SELECT avg(is_late::INT) FROM loaded_rentals WHERE year(rental_date) < 2010 AND year(return_date) < 2010
        ))
        FROM loaded_rentals LEFT JOIN (
            SELECT customer_id, sum(is_late::INT) AS late, count(*) AS returns FROM loaded_rentals
            WHERE year(rental_date) < 2010 AND year(return_date) < 2010 GROUP BY customer_id
        ) USING (customer_id)
        WHERE year(rental_date) = 2010 ORDER BY rental_id
        """,
    )
    predictions = values(late_return_risk(spark, sample))
    assert [rental[:2] for rental in predictions] == [rental[:2] for rental in baseline]
    assert all(0 <= probability <= 1 for _, _, probability in predictions)

    def sum_squared_errors(rentals):
        return sum(
            (is_late - probability) ** 2
            for _, is_late, probability in rentals
            if is_late is not None
        )

    assert sum_squared_errors(predictions) < sum_squared_errors(baseline)


def test_late_return_risk_ignores_holdout_returns(spark, odd):
    backdated_star = with_final_year_changed(
        spark, odd, "rental", "return_date", "TIMESTAMP_NTZ '2009-01-01'"
    )
    before, after = (
        dict(values(late_return_risk(spark, star), "rental_id", "late_probability"))
        for star in (odd, backdated_star)
    )
    assert before and after == pytest.approx(before, abs=1e-9)


@pytest.mark.parametrize(
    ("returned", "chance"), [(None, 0.5), ("2010-02-01", 0.5), ("2005-07-01", 1.0)]
)
def test_late_return_risk_with_minimal_training_data(spark, landing, returned, chance):
    rentals = [
        make_row("rental", 1, return_date=returned),
        make_row("rental", 2, rental_date="2010-01-01"),
    ]
    assert values(
        late_return_risk(
            spark, write_landing(landing, **make_minimal_tables(rental=rentals))
        )
    ) == [(2, None, chance)]


def test_forecast_outperforms_prior_year_weekday_mean_baseline(spark, sample):
    revenue = defaultdict(float)
    for store_id, day, amount in query_landing(
        sample, "SELECT store_id, payment_date::DATE, paid FROM loaded_payments"
    ):
        revenue[store_id, day] += float(amount)
    prior_days_by_weekday = defaultdict(list)
    for (day,) in query_landing(
        sample, "SELECT day FROM calendar_days WHERE year(day) = 2009"
    ):
        prior_days_by_weekday[day.weekday()].append(day)

    forecast_rows = revenue_forecast(spark, sample).collect()
    assert [(len(forecast_rows),)] == query_landing(
        sample, "SELECT count(*) * 365 FROM src_store"
    )
    model_error = baseline_error = 0.0
    for store_id, day, actual, forecast in forecast_rows:
        assert float(actual) == pytest.approx(revenue[store_id, day])
        baseline = np.mean(
            [
                revenue[store_id, prior_day]
                for prior_day in prior_days_by_weekday[day.weekday()]
            ]
        )
        model_error += (float(actual) - forecast) ** 2
        baseline_error += (float(actual) - max(baseline, 0)) ** 2
    assert model_error < baseline_error


def test_forecast_ignores_holdout_payments_and_is_non_negative(spark, odd):
    inflated_star = with_final_year_changed(spark, odd, "payment", "amount", "500.00")
    before, after = (
        {
            row[:2]: row.forecast_revenue
            for row in revenue_forecast(spark, star).collect()
        }
        for star in (odd, inflated_star)
    )
    assert after == pytest.approx(before)
    assert all(
        math.isfinite(forecast) and forecast >= 0 for forecast in before.values()
    )


class RentalHistory:
    """Pre-2010 rental history, used for brute-force scoring of customer-film pairs."""

    def __init__(self, landing):
        self.category = dict(
            query_landing(landing, "SELECT film_id, category_key FROM films")
        )
        self.seen = defaultdict(set)
        training_rentals = query_landing(
            landing,
            "SELECT customer_id, film_id FROM loaded_rentals WHERE year(rental_date) < 2010",
        )
        for customer, film in training_rentals:
            self.seen[customer].add(film)
        self.renters = Counter(film for films in self.seen.values() for film in films)
        self.category_renters = Counter(
            self.category[film] for film in self.renters.elements()
        )

    def scores(self, customer):
        category_counts = Counter(self.category[film] for film in self.seen[customer])
        prior = PRIOR_FILMS / self.renters.total()
        weights = {
            category: category_counts[category] / renters + prior
            for category, renters in self.category_renters.items()
        }
        unseen = self.renters.keys() - self.seen[customer]
        return {
            film: self.renters[film] * weights[self.category[film]] for film in unseen
        }


def group_recommendations_by_customer(recommendations_df):
    recs_by_customer = defaultdict(list)
    for rec in sorted(recommendations_df.collect()):
        recs_by_customer[rec.customer_id].append(rec)
    return recs_by_customer


@pytest.mark.parametrize("chart_page", [2, 12, 1000])
def test_recommendations_are_exact_top_k_unseen_films(spark, odd, odd_load, chart_page):
    history = RentalHistory(odd)
    star = StoredStar(odd_load.tables)
    recs_by_customer = group_recommendations_by_customer(
        film_recommendations(
            spark, star, group_films=by_category, chart_page=chart_page
        )
    )
    assert recs_by_customer.keys() <= history.seen.keys()
    top_films = sorted(
        history.renters, key=lambda film: (-history.renters[film], film)
    )[:2]
    assert any(set(top_films) <= set(seen) for seen in history.seen.values())
    for customer in history.seen:
        scores, recs = history.scores(customer), recs_by_customer[customer]
        assert [rec.pick_rank for rec in recs] == list(
            range(1, min(10, len(scores)) + 1)
        )
        assert len({rec.film_id for rec in recs}) == len(recs)
        assert [rec.score for rec in recs] == pytest.approx(
            [scores[rec.film_id] for rec in recs]
        )
        assert [rec.score for rec in recs] == pytest.approx(
            sorted(scores.values(), reverse=True)[:10]
        )


def compute_lift_over_popularity(landing, recommendations_df):
    """Return the 2010 hit count relative to a baseline of each customer's most popular unseen films."""
    history = RentalHistory(landing)
    holdout_pairs = set(
        query_landing(
            landing,
            "SELECT customer_id, film_id FROM loaded_rentals WHERE year(rental_date) = 2010",
        )
    )
    popularity_ranking = sorted(
        history.renters, key=lambda film: (-history.renters[film], film)
    )
    baseline_pairs = {
        (customer, film)
        for customer, seen in history.seen.items()
        for film in islice(
            (candidate for candidate in popularity_ranking if candidate not in seen), 10
        )
    }
    recommended_pairs = set(values(recommendations_df, "customer_id", "film_id"))
    assert Counter(customer for customer, _ in recommended_pairs) == Counter(
        customer for customer, _ in baseline_pairs
    )
    assert all(
        film in history.renters and film not in history.seen[customer]
        for customer, film in recommended_pairs
    )
    return len(recommended_pairs & holdout_pairs) / len(baseline_pairs & holdout_pairs)


def test_category_preferences_outperform_popularity_baseline(spark, sample):
    assert (
        compute_lift_over_popularity(
            sample, film_recommendations(spark, sample, group_films=by_category)
        )
        > 1
    )


def test_learned_preferences_substantially_outperform_popularity_baseline(
    spark, large_sample
):
    assert (
        compute_lift_over_popularity(
            large_sample, film_recommendations(spark, large_sample)
        )
        > 1.5
    )


@pytest.mark.parametrize("source", ["sample", "odd"])
def test_learned_preferences_degrade_gracefully_on_sparse_data(spark, request, source):
    landing = request.getfixturevalue(source)
    assert (
        compute_lift_over_popularity(landing, film_recommendations(spark, landing))
        > 0.8
    )


def test_no_recommendations_when_customer_has_rented_every_film(spark, landing):
    assert film_recommendations(
        spark,
        write_landing(landing, **make_minimal_tables(rental=[make_row("rental", 1)])),
    ).isEmpty()
