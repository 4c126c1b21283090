SELECT customer_id, first_name || ' ' || last_name AS full_name, count(*) AS total_rentals
FROM loaded_rentals JOIN customers USING (customer_id) GROUP BY ALL
ORDER BY total_rentals DESC, customer_id LIMIT 10
