SELECT category_name, count(*) AS total_rentals FROM loaded_rentals JOIN films USING (film_id) GROUP BY ALL
ORDER BY total_rentals DESC, category_name
