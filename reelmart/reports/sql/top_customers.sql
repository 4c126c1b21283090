SELECT customer_id, first_name || ' ' || last_name AS full_name, city, country,
       sum(paid)::DECIMAL(28, 2) AS total_spent, count(*) AS payment_count
FROM loaded_payments JOIN customers USING (customer_id) JOIN addresses USING (address_id) GROUP BY ALL
ORDER BY total_spent DESC, payment_count DESC, customer_id LIMIT 10
