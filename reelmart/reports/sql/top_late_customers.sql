SELECT customer_id, first_name || ' ' || last_name AS full_name, count(*) AS late_returns
FROM loaded_rentals JOIN customers USING (customer_id) WHERE is_late GROUP BY ALL
ORDER BY late_returns DESC, customer_id LIMIT 10
