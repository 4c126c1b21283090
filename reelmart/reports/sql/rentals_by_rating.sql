SELECT rating, count(*) AS total_rentals FROM loaded_rentals JOIN src_film USING (film_id) GROUP BY ALL
ORDER BY total_rentals DESC, rating NULLS FIRST
