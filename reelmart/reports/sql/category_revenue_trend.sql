SELECT category_name, year(payment_date)::INTEGER AS year, month(payment_date)::INTEGER AS month_number,
       sum(paid)::DECIMAL(28, 2) AS total_revenue
FROM loaded_payments JOIN films USING (film_id) GROUP BY ALL
