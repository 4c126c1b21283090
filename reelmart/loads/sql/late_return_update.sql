WITH
stored AS (
    SELECT * FROM src_rental WHERE last_update < '2010-01-01'
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
),
updated AS (
    SELECT s.rental_id, r.return_date, f.rental_duration, r.return_date IS DISTINCT FROM s.return_date AS was_updated,
           floor((epoch_us(r.return_date) - epoch_us(s.rental_date)) / 86400000000)::INTEGER AS days
    FROM stored s
    JOIN src_inventory i ON i.inventory_id = s.inventory_id
    JOIN src_film f ON f.film_id = i.film_id
    JOIN rentals r ON r.rental_id = s.rental_id
    WHERE s.rental_date IS NOT NULL
)
SELECT rental_id, return_date AS return_date_actual, strftime(return_date, '%Y%m%d')::INTEGER AS return_date_key,
       days AS rental_duration_days, days > rental_duration AS is_late_return,
       CASE WHEN days IS NOT NULL THEN greatest(days - rental_duration, 0) END AS days_overdue, was_updated
FROM updated
