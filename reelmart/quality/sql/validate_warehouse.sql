WITH facts AS (
    SELECT 'fact_rental' AS table_name, customer_key, film_key, store_key, staff_key, in_calendar FROM keyed_rentals
    UNION ALL SELECT 'fact_payment', customer_key, film_key, store_key, staff_key, in_calendar FROM keyed_payments
)
SELECT * FROM (
    SELECT * FROM dimension_sizes
    UNION ALL SELECT 'fact_rental', count(*) FROM rentals
    UNION ALL SELECT 'fact_payment', count(*) FROM payments
)
LEFT JOIN (
    SELECT table_name,
           count(*) - count(customer_key) AS missing_customers, count(*) - count(film_key) AS missing_films,
           count(*) - count(store_key) AS missing_stores, count(*) - count(staff_key) AS missing_staff,
           count(*) FILTER (NOT in_calendar) AS missing_dates
    FROM facts GROUP BY table_name
) USING (table_name)
