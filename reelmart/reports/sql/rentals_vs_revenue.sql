WITH
members (dimension_name, member_id) AS (
    SELECT 'customer', customer_id FROM customers
    UNION ALL SELECT 'film', film_id FROM src_film
    UNION ALL SELECT 'store', store_id FROM src_store
),
facts AS (
    SELECT customer_id, film_id, store_id, 1 AS rented, 0 AS paid FROM loaded_rentals
    UNION ALL SELECT customer_id, film_id, store_id, 0, paid FROM loaded_payments
),
credited AS (
    SELECT unnest(['customer', 'film', 'store']) AS dimension_name,
           unnest([customer_id, film_id, store_id]) AS member_id, rented, paid
    FROM facts
)
SELECT dimension_name, member_id, coalesce(sum(rented), 0)::BIGINT AS total_rentals,
       coalesce(sum(paid), 0)::DECIMAL(28, 2) AS total_revenue
FROM members LEFT JOIN credited USING (dimension_name, member_id) GROUP BY ALL
