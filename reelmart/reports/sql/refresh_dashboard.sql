WITH
returned_by_category AS (
    SELECT count(*) AS n FROM loaded_rentals JOIN films USING (film_id)
    WHERE return_date IS NOT NULL GROUP BY category_name
),
result_rows (result_name, measure) AS (
    SELECT 'kpis', coalesce(sum(paid), 0) FROM loaded_payments
    UNION ALL SELECT 'monthly_revenue', sum(paid) FROM loaded_payments GROUP BY date_trunc('month', payment_date)
    UNION ALL SELECT 'revenue_by_category', sum(paid)
        FROM loaded_payments JOIN films USING (film_id) GROUP BY category_name
    UNION ALL SELECT 'store_performance', total_revenue FROM store_totals
    UNION ALL SELECT 'late_returns_by_category', n FROM returned_by_category
    UNION ALL SELECT 'rental_duration_by_category', n FROM returned_by_category
    UNION ALL (
        SELECT 'top_films_by_rentals', count(*) FROM loaded_rentals JOIN films USING (film_id)
        GROUP BY title, category_name ORDER BY 2 DESC LIMIT 10
    )
    UNION ALL (
        SELECT 'top_customers', sum(paid)
        FROM loaded_payments JOIN customers USING (customer_id) JOIN addresses USING (address_id)
        GROUP BY customer_id ORDER BY 2 DESC LIMIT 10
    )
)
SELECT result_name, count(measure) AS row_count, coalesce(sum(measure), 0)::DECIMAL(28, 2) AS control_total
FROM (
    SELECT unnest([
        'kpis', 'monthly_revenue', 'top_films_by_rentals', 'revenue_by_category', 'store_performance',
        'top_customers', 'late_returns_by_category', 'rental_duration_by_category'
    ]) AS result_name
)
LEFT JOIN result_rows USING (result_name) GROUP BY result_name
UNION ALL SELECT 'dw_counts', 12, NULL
