SELECT store_id, payment_date::DATE AS payment_day, sum(paid)::DECIMAL(28, 2) AS total_revenue,
       count(*) AS payment_count
FROM loaded_payments GROUP BY ALL
