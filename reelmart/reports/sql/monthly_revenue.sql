SELECT year(payment_date)::INTEGER AS year, month(payment_date)::INTEGER AS month_number,
       monthname(payment_date) AS month_name, strftime(payment_date, '%Y-%m') AS month_label,
       sum(paid)::DECIMAL(28, 2) AS total_revenue, count(*) AS payment_count
FROM loaded_payments GROUP BY ALL
ORDER BY year, month_number
