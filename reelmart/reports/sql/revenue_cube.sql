SELECT grouping(year, store_id, category_name, rating)::INTEGER AS rolled_up, year, store_id, category_name, rating,
       sum(paid)::DECIMAL(28, 2) AS total_revenue, count(*) AS payment_count,
       count(DISTINCT customer_id) AS paying_customers
FROM (SELECT *, year(payment_date)::INTEGER AS year FROM loaded_payments) JOIN films USING (film_id)
GROUP BY CUBE (year, store_id, category_name, rating) HAVING count(*) > 0
