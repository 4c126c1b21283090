SELECT payment_id, strftime(payment_date, '%Y%m%d')::INTEGER AS payment_date_key,
       customer_key, staff_key, store_key, rental_id, film_key,
       paid AS payment_amount, 1 AS payment_count, payment_date AS payment_date_actual
FROM loaded_payments
