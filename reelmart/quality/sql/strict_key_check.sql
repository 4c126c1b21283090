WITH
pairs AS (
    SELECT DISTINCT film_id, actor_id, film_key, actor_key
    FROM src_film_actor LEFT JOIN film_keys USING (film_id) LEFT JOIN actor_keys USING (actor_id)
),
with_film AS (SELECT * FROM keyed_rentals WHERE film_key IS NOT NULL),
counted (table_name, key_name, checked_rows, found_rows) AS (
    SELECT 'dim_film', 'language', count(*), count(language_key) FROM src_film LEFT JOIN languages USING (language_id)
    UNION ALL SELECT 'dim_film', 'category', count(*), count(category_key) FROM films
    UNION ALL SELECT 'bridge_film_actor', 'film', count(*), count(film_key) FROM pairs
    UNION ALL SELECT 'bridge_film_actor', 'actor', count(*), count(actor_key) FROM pairs
    UNION ALL SELECT 'dim_store', 'location', count(*), count(city)
        FROM src_store LEFT JOIN addresses USING (address_id)
    UNION ALL SELECT 'dim_customer', 'location', count(*), count(city)
        FROM customers LEFT JOIN addresses USING (address_id)
    UNION ALL SELECT 'dim_staff', 'store', count(*), count(store_key)
        FROM src_staff LEFT JOIN store_keys USING (store_id)
    UNION ALL SELECT 'fact_rental', 'customer', count(*), count(customer_key) FROM with_film
    UNION ALL SELECT 'fact_rental', 'staff', count(*), count(staff_key) FROM with_film
    UNION ALL SELECT 'fact_rental', 'store', count(*), count(store_key) FROM with_film
    UNION ALL SELECT 'fact_payment', 'customer', count(*), count(customer_key) FROM keyed_payments
    UNION ALL SELECT 'fact_payment', 'staff', count(*), count(staff_key) FROM keyed_payments
    UNION ALL SELECT 'fact_payment', 'film', count(*), count(film_key) FROM keyed_payments
    UNION ALL SELECT 'fact_payment', 'store', count(*), count(store_key) FROM keyed_payments
)
SELECT table_name, key_name, checked_rows, checked_rows - found_rows AS missing_rows,
       CASE WHEN missing_rows = 0 THEN 'ok' WHEN table_name = 'fact_payment' THEN 'drop' ELSE 'abort' END AS outcome
FROM counted
