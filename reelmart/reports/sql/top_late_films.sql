SELECT film_id, title, count(*) AS late_returns
FROM loaded_rentals JOIN src_film USING (film_id) WHERE is_late GROUP BY ALL
ORDER BY late_returns DESC, film_id LIMIT 10
