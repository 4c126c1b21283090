WITH
landed (dimension_name, natural_id, last_update) AS (
    SELECT 'actor', actor_id, last_update FROM src_actor
    UNION ALL SELECT 'film', film_id, last_update FROM src_film
    UNION ALL SELECT 'store', store_id, last_update FROM src_store
    UNION ALL SELECT 'staff', staff_id, last_update FROM src_staff
    UNION ALL SELECT 'customer', customer_id, last_update FROM src_customer
),
arrivals AS (
    SELECT dimension_name, natural_id,
           min(CASE WHEN last_update < '2008-01-01' THEN 1 WHEN last_update < '2010-01-01' THEN 2 ELSE 3 END)
               AS run_number
    FROM landed GROUP BY ALL
)
SELECT dimension_name, natural_id,
       row_number() OVER (PARTITION BY dimension_name ORDER BY run_number, natural_id) AS surrogate_key, run_number
FROM arrivals
