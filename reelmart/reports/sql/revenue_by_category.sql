SELECT category_name, sum(paid)::DECIMAL(28, 2) AS total_revenue, count(*) AS payment_count
FROM loaded_payments JOIN films USING (film_id) GROUP BY ALL
ORDER BY total_revenue DESC, category_name
