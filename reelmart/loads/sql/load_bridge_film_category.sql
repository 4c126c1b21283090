SELECT DISTINCT film_key, c.category_key, c.category_key = p.category_key AS is_primary
FROM src_film_category
JOIN film_keys USING (film_id)
JOIN categories c USING (category_id)
JOIN primary_categories p USING (film_id)
