SELECT category_name, count(*) AS total_rentals, count(*) FILTER (is_late) AS late_returns,
       ((20000 * late_returns + total_rentals) // (2 * total_rentals) * 0.01)::DECIMAL(18, 2)
           AS late_return_percentage
FROM loaded_rentals JOIN films USING (film_id) WHERE return_date IS NOT NULL GROUP BY category_name
ORDER BY late_return_percentage DESC, late_returns DESC, category_name
