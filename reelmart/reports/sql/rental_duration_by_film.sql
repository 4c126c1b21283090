SELECT film_id, title, n AS returned_rentals,
       ((200 * kept + sign(kept) * n) // (2 * n) * 0.01)::DECIMAL(18, 2) AS avg_rental_duration_days
FROM (
    SELECT film_id, count(*) AS n, sum(days_kept)::BIGINT AS kept
    FROM loaded_rentals WHERE return_date IS NOT NULL GROUP BY film_id
)
JOIN src_film USING (film_id)
