SELECT actor_id, first_name || ' ' || last_name AS full_name,
       count(DISTINCT film_id) AS films, count(rental_id) AS total_rentals
FROM src_actor LEFT JOIN casts USING (actor_id) LEFT JOIN loaded_rentals USING (film_id) GROUP BY ALL
