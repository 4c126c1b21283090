SELECT store_id,
       CASE
           WHEN days <= 0 THEN 'not_due' WHEN days <= 7 THEN '1-7' WHEN days <= 30 THEN '8-30'
           WHEN days <= 90 THEN '31-90' ELSE 'over_90'
       END AS age_band,
       count(*) AS open_rentals, count(DISTINCT customer_id) AS customers,
       sum(replacement_cost)::DECIMAL(28, 2) AS cost_at_risk
FROM (
    SELECT *, floor((epoch_us(TIMESTAMP '2011-01-01') - epoch_us(rental_date)) / 86400000000) - rental_duration AS days
    FROM loaded_rentals WHERE return_date IS NULL
)
JOIN src_film USING (film_id) GROUP BY ALL
