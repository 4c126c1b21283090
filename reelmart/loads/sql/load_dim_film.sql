SELECT film_key, film_id, title, description, release_year,
       spoken.language_key, original.language_key AS original_language_key,
       f.rental_duration, rental_rate, length AS length_minutes, replacement_cost, rating, special_features,
       coalesce(category_key, (SELECT count(*) + 1 FROM categories)) AS category_key, category_name
FROM films f
JOIN film_keys USING (film_id)
LEFT JOIN languages spoken ON spoken.language_id = f.language_id
LEFT JOIN languages original ON original.language_id = f.original_language_id
