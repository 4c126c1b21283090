SELECT rental_id, customer_id, staff_id, film_id, store_id,
       strftime(rental_date, '%Y%m%d')::INTEGER AS rental_date_key,
       strftime(return_date, '%Y%m%d')::INTEGER AS return_date_key,
       days_kept AS rental_duration_days, is_late AS is_late_return, days_overdue
FROM loaded_rentals
