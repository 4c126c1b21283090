SELECT film_id, title, count(name) AS actor_count,
       coalesce(list(name ORDER BY name) FILTER (name IS NOT NULL), []) AS actor_names
FROM src_film
LEFT JOIN (SELECT film_id, first_name || ' ' || last_name AS name FROM casts JOIN src_actor USING (actor_id))
    USING (film_id)
GROUP BY film_id, title
