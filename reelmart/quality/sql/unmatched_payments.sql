SELECT payment_id, rental_id, amount,
       CASE
           WHEN rental_id IS NULL THEN 'no_rental'
           WHEN rental_id NOT IN (SELECT rental_id FROM src_rental) THEN 'unknown_rental'
           ELSE 'rental_not_loaded'
       END AS reason
FROM payments ANTI JOIN loaded_rentals USING (rental_id)
