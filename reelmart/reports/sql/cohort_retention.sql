WITH
members AS (
    SELECT customer_id, date_trunc('month', min(rental_date))::DATE AS cohort_month FROM loaded_rentals GROUP BY 1
),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, rental_date::DATE)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       ((20000 * active_customers + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(18, 2) AS retention_percentage
FROM loaded_rentals JOIN members USING (customer_id) JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
