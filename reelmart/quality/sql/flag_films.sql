SELECT film_id, rental_rate, rental_rate <= 0 AS rate_flagged, category_name, category_key IS NULL AS category_flagged
FROM films
