WITH
chosen AS (SELECT actor_id FROM casts GROUP BY actor_id ORDER BY count(*) DESC, actor_id LIMIT 10),
marked AS (
    SELECT *, film_id IN (SELECT film_id FROM casts JOIN chosen USING (actor_id)) AS featured FROM loaded_payments
)
SELECT year(payment_date)::INTEGER AS year, sum(paid)::DECIMAL(28, 2) AS total_revenue,
       count(*) FILTER (featured) AS featured_payments,
       coalesce(sum(paid) FILTER (featured), 0)::DECIMAL(28, 2) AS featured_revenue
FROM marked GROUP BY ALL
