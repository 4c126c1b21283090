WITH
landed (table_name, id, last_update) AS (
    SELECT 'src_address', address_id, last_update FROM src_address
    UNION ALL SELECT 'src_actor', actor_id, last_update FROM src_actor
    UNION ALL SELECT 'src_film', film_id, last_update FROM src_film
    UNION ALL SELECT 'src_store', store_id, last_update FROM src_store
    UNION ALL SELECT 'src_staff', staff_id, last_update FROM src_staff
    UNION ALL SELECT 'src_customer', customer_id, last_update FROM src_customer
    UNION ALL SELECT 'src_inventory', inventory_id, last_update FROM src_inventory
    UNION ALL SELECT 'src_rental', rental_id, last_update FROM src_rental
    UNION ALL SELECT 'src_payment', payment_id, last_update FROM src_payment
),
marks AS (
    SELECT 'src_' || unnest(
        ['address', 'actor', 'film', 'store', 'staff', 'customer', 'inventory', 'rental', 'payment']
    ) AS table_name, TIMESTAMP '2010-01-01' AS old_mark
)
SELECT m.table_name, old_mark, count(id) AS delta_rows, count(DISTINCT id) AS delta_ids,
       coalesce(max(last_update), old_mark) AS new_mark
FROM marks m LEFT JOIN landed l ON l.table_name = m.table_name AND l.last_update >= m.old_mark
GROUP BY m.table_name, old_mark
