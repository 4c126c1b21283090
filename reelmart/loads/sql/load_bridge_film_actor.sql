SELECT film_key, actor_key FROM casts JOIN film_keys USING (film_id) JOIN actor_keys USING (actor_id)
