SELECT payment_id, customer_id, staff_id, rental_id, film_id, store_id,
       strftime(payment_date, '%Y%m%d')::INTEGER AS payment_date_key, paid AS payment_amount
FROM loaded_payments
