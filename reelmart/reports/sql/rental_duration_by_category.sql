SELECT category_name,
       ((200 * kept + sign(kept) * n) // (2 * n) * 0.01)::DECIMAL(18, 2) AS avg_rental_duration_days,
       ((200 * overdue + n) // (2 * n) * 0.01)::DECIMAL(18, 2) AS avg_days_overdue, n AS total_rentals
FROM (
    SELECT category_name, count(*) AS n, sum(days_kept)::BIGINT AS kept, sum(days_overdue)::BIGINT AS overdue
    FROM loaded_rentals JOIN films USING (film_id) WHERE return_date IS NOT NULL GROUP BY category_name
)
ORDER BY avg_rental_duration_days DESC, category_name
