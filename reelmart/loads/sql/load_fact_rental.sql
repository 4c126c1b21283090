SELECT rental_id, strftime(rental_date, '%Y%m%d')::INTEGER AS rental_date_key,
       strftime(return_date, '%Y%m%d')::INTEGER AS return_date_key,
       customer_key, film_key, store_key, staff_key, inventory_id,
       days_kept AS rental_duration_days, rental_duration AS expected_duration_days,
       is_late AS is_late_return, days_overdue, 1 AS rental_count,
       rental_date AS rental_date_actual, return_date AS return_date_actual
FROM loaded_rentals
