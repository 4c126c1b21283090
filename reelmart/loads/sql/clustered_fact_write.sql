SELECT table_name, strftime(moment, '%Y%m')::INTEGER AS month_key, count(*) AS row_count,
       strftime(min(moment), '%Y%m%d')::INTEGER AS first_date_key,
       strftime(max(moment), '%Y%m%d')::INTEGER AS last_date_key
FROM (
    SELECT 'fact_rental' AS table_name, rental_date AS moment FROM loaded_rentals
    UNION ALL SELECT 'fact_payment', payment_date FROM loaded_payments
)
GROUP BY 1, 2
