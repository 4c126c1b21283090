SELECT title, category_name, sum(paid)::DECIMAL(28, 2) AS total_revenue
FROM loaded_payments JOIN films USING (film_id) GROUP BY ALL
ORDER BY total_revenue DESC, title, category_name LIMIT 10
