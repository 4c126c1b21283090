SELECT language_name, count(*) AS total_rentals
FROM loaded_rentals JOIN src_film USING (film_id) LEFT JOIN languages USING (language_id) GROUP BY ALL
ORDER BY total_rentals DESC, language_name NULLS FIRST
