SELECT rental_id, rental_date, CASE WHEN r.return_date < rental_date THEN NULL ELSE r.return_date END AS return_date,
       coalesce(r.return_date < rental_date, false) AS return_flagged,
       CASE
           WHEN rental_date IS NULL THEN 'DQ-01'
           WHEN customer_key IS NULL THEN 'DQ-04'
           WHEN film_key IS NULL THEN 'DQ-05'
       END AS reject_rule,
       skipped_rows
FROM keyed_rentals r
JOIN (SELECT rental_id, count(*) - 1 AS skipped_rows FROM src_rental GROUP BY rental_id) USING (rental_id)
