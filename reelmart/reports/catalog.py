"""Registry of star schema reports, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelmart.reports import customers, exploration, films, periods, standard, stores

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        standard.kpis,
        standard.monthly_revenue,
        standard.top_films_by_rentals,
        standard.top_films_by_revenue,
        standard.revenue_by_category,
        standard.store_performance,
        standard.top_customers,
        standard.staff_performance,
        standard.late_returns_by_category,
        standard.rental_duration_by_category,
        films.category_popularity,
        films.rentals_by_rating,
        films.rentals_by_language,
        films.top_late_films,
        films.rental_duration_by_film,
        films.category_revenue_trend,
        films.film_cast_lists,
        films.actor_popularity,
        films.revenue_for_actor_set,
        customers.top_renters,
        customers.top_late_customers,
        customers.customer_frequency,
        customers.customer_geography,
        customers.customer_value_scores,
        customers.cohort_retention,
        stores.staff_workload,
        stores.store_geography,
        stores.store_revenue_attribution,
        stores.rentals_vs_revenue,
        stores.store_revenue_growth,
        stores.daily_rentals_out,
        stores.overdue_aging,
        stores.film_stock_pressure,
        periods.daily_activity,
        periods.rental_activity,
        periods.revenue_by_period,
        periods.seasonal_demand,
        periods.rental_return_weekdays,
        periods.lateness_by_day_rule,
        exploration.revenue_cube,
        exploration.approx_active_customers,
        exploration.approx_duration_percentiles,
        exploration.approx_heavy_hitters,
    )
}
