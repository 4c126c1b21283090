WITH
stock AS (
    SELECT i.film_id, i.store_id, count(DISTINCT inventory_id) AS copies,
           count(*) FILTER (rental_id IS NULL) AS idle_copies, count(rental_id) AS total_rentals
    FROM src_inventory i LEFT JOIN loaded_rentals USING (inventory_id)
    WHERE i.film_id IN (SELECT film_id FROM src_film) AND i.store_id IN (SELECT store_id FROM src_store)
    GROUP BY ALL
),
moves AS (
    SELECT film_id, store_id, rental_date AS instant, 1 AS step FROM loaded_rentals
    UNION ALL SELECT film_id, store_id, return_date, -1 FROM loaded_rentals WHERE return_date >= rental_date
),
levels AS (
    SELECT film_id, store_id, sum(step) OVER (PARTITION BY film_id, store_id ORDER BY instant) AS level FROM moves
)
SELECT stock.*, coalesce(max(level), 0)::BIGINT AS peak_out
FROM stock LEFT JOIN levels USING (film_id, store_id) GROUP BY ALL
