WITH takings AS (
    SELECT p.store_id AS copy_store, s.store_id AS home_store, paid
    FROM loaded_payments p JOIN src_staff s USING (staff_id)
)
SELECT store_id, 'Store ' || store_id AS store_label,
       (SELECT coalesce(sum(paid), 0) FROM takings WHERE copy_store = store_id)::DECIMAL(28, 2) AS copy_revenue,
       (SELECT coalesce(sum(paid), 0) FROM takings WHERE home_store = store_id)::DECIMAL(28, 2) AS staff_revenue,
       (
           SELECT coalesce(sum(paid), 0) FROM takings WHERE home_store = store_id AND copy_store <> home_store
       )::DECIMAL(28, 2) AS revenue_taken_elsewhere
FROM src_store
