WITH report_rows (report_name, measure) AS (
    SELECT 'monthly_revenue', sum(paid) FROM loaded_payments GROUP BY date_trunc('month', payment_date)
    UNION ALL SELECT 'revenue_by_category', sum(paid)
        FROM loaded_payments JOIN films USING (film_id) GROUP BY category_name
    UNION ALL SELECT 'staff_performance', sum(paid) FROM loaded_payments JOIN src_staff s USING (staff_id)
        WHERE s.store_id IN (SELECT store_id FROM src_store) GROUP BY staff_id
    UNION ALL SELECT 'store_performance', total_revenue FROM store_totals
    UNION ALL SELECT 'late_returns_by_category', count(*) FROM loaded_rentals JOIN films USING (film_id)
        WHERE return_date IS NOT NULL GROUP BY category_name
    UNION ALL (
        SELECT 'top_films_by_revenue', sum(paid) FROM loaded_payments JOIN films USING (film_id)
        GROUP BY title, category_name ORDER BY 2 DESC LIMIT 10
    )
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
SELECT report_name, count(measure) AS row_count, coalesce(sum(measure), 0)::DECIMAL(28, 2) AS control_total
FROM (
    SELECT unnest([
        'monthly_revenue', 'top_films_by_rentals', 'top_films_by_revenue', 'revenue_by_category',
        'store_performance', 'top_customers', 'staff_performance', 'late_returns_by_category'
    ]) AS report_name
)
LEFT JOIN report_rows USING (report_name) GROUP BY report_name
