-- What the source tables mean, stated once for every job's specification.
WITH
customers AS (
    SELECT * FROM src_customer QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1
),
rentals AS (
    SELECT * FROM src_rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
),
payments AS (SELECT DISTINCT * FROM src_payment),
languages AS (
    SELECT rank() OVER (ORDER BY lookup_id) AS language_key, lookup_id AS language_id,
           trim(lookup_name, ' ') AS language_name
    FROM src_lookup WHERE kind = 'language'
),
categories AS (
    SELECT rank() OVER (ORDER BY lookup_id) AS category_key, lookup_id AS category_id, lookup_name AS category_name
    FROM src_lookup WHERE kind = 'category'
),
addresses AS (
    SELECT a.address_id, a.address, nullif(a.address2, '') AS address2, nullif(a.district, '') AS district,
           city.lookup_name AS city, country.lookup_name AS country,
           nullif(a.postal_code, '') AS postal_code, nullif(a.phone, '') AS phone, a.last_update
    FROM src_address a
    JOIN src_lookup city ON city.kind = 'city' AND city.lookup_id = a.city_id
    JOIN src_lookup country ON country.kind = 'country' AND country.lookup_id = city.country_id
),
located_addresses AS (
    SELECT dense_rank() OVER (ORDER BY first_address_id) AS location_key, *
    FROM (
        SELECT *, min(address_id) OVER (
            PARTITION BY address, address2, district, city, country, postal_code, phone
        ) AS first_address_id
        FROM addresses
    )
),
primary_categories AS (
    SELECT film_id, category_key, category_name
    FROM src_film_category JOIN categories USING (category_id)
    QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY category_name, category_id) = 1
),
films AS (
    SELECT f.*, p.category_key, coalesce(p.category_name, 'Uncategorized') AS category_name
    FROM src_film f LEFT JOIN primary_categories p USING (film_id)
),
casts AS (
    SELECT DISTINCT film_id, actor_id FROM src_film_actor
    WHERE film_id IN (SELECT film_id FROM src_film) AND actor_id IN (SELECT actor_id FROM src_actor)
),
actor_keys AS (SELECT actor_id, rank() OVER (ORDER BY actor_id) AS actor_key FROM src_actor),
customer_keys AS (SELECT customer_id, rank() OVER (ORDER BY customer_id) AS customer_key FROM customers),
film_keys AS (SELECT film_id, rank() OVER (ORDER BY film_id) AS film_key, rental_duration FROM src_film),
staff_keys AS (SELECT staff_id, rank() OVER (ORDER BY staff_id) AS staff_key FROM src_staff),
store_keys AS (SELECT store_id, rank() OVER (ORDER BY store_id) AS store_key FROM src_store),
keyed_rentals AS (
    SELECT r.*, i.film_id, i.store_id, customer_key, staff_key, film_key, store_key, rental_duration,
           coalesce(year(rental_date) BETWEEN 2005 AND 2010, false) AS in_calendar,
           floor((epoch_us(return_date) - epoch_us(rental_date)) / 86400000000)::INTEGER AS days_kept,
           days_kept > rental_duration AS is_late,
           CASE WHEN is_late THEN days_kept - rental_duration WHEN NOT is_late THEN 0 END AS days_overdue
    FROM rentals r
    LEFT JOIN src_inventory i USING (inventory_id)
    LEFT JOIN film_keys USING (film_id)
    LEFT JOIN store_keys USING (store_id)
    LEFT JOIN customer_keys USING (customer_id)
    LEFT JOIN staff_keys USING (staff_id)
),
keyed_payments AS (
    SELECT p.*, r.film_id, r.store_id, c.customer_key, s.staff_key, r.film_key, r.store_key,
           year(payment_date) BETWEEN 2005 AND 2010 AS in_calendar,
           coalesce(amount, 0)::DECIMAL(18, 2) AS paid
    FROM payments p
    LEFT JOIN keyed_rentals r ON r.rental_id = p.rental_id
    LEFT JOIN customer_keys c ON c.customer_id = p.customer_id
    LEFT JOIN staff_keys s ON s.staff_id = p.staff_id
),
loaded_rentals AS (
    SELECT * FROM keyed_rentals WHERE in_calendar AND customer_key + staff_key + film_key + store_key IS NOT NULL
),
loaded_payments AS (
    SELECT * FROM keyed_payments WHERE in_calendar AND customer_key + staff_key + film_key + store_key IS NOT NULL
),
customer_days AS (
    SELECT *, last_update::DATE AS day FROM src_customer
    QUALIFY row_number() OVER (PARTITION BY customer_id, last_update::DATE ORDER BY last_update DESC) = 1
),
customer_versions AS (
    SELECT *, lead(eff_start_date) OVER (PARTITION BY customer_id ORDER BY eff_start_date) AS eff_end_date
    FROM (
        SELECT customer_id, email, address_id, active,
               CASE WHEN row_number() OVER days = 1 THEN least(day, create_date::DATE) ELSE day END AS eff_start_date
        FROM customer_days
        WINDOW days AS (PARTITION BY customer_id ORDER BY day)
        QUALIFY email IS DISTINCT FROM lag(email) OVER days
             OR address_id IS DISTINCT FROM lag(address_id) OVER days
             OR active IS DISTINCT FROM lag(active) OVER days
    )
),
store_totals AS (
    SELECT s.store_id, a.city, a.country,
           (SELECT count(*) FROM loaded_rentals r WHERE r.store_id = s.store_id) AS total_rentals,
           (SELECT coalesce(sum(paid), 0) FROM loaded_payments p WHERE p.store_id = s.store_id)::DECIMAL(28, 2)
               AS total_revenue,
           (SELECT count(*) FROM loaded_payments p WHERE p.store_id = s.store_id) AS total_payments
    FROM src_store s JOIN addresses a USING (address_id)
),
calendar_days AS (
    SELECT day::DATE AS day FROM generate_series(DATE '2005-01-01', DATE '2010-12-31', INTERVAL 1 DAY) AS days (day)
),
dimension_sizes (table_name, row_count) AS (
    SELECT 'dim_date', count(*) FROM calendar_days
    UNION ALL SELECT 'dim_location', count(DISTINCT location_key) FROM located_addresses
    UNION ALL SELECT 'dim_language', count(*) FROM languages
    UNION ALL SELECT 'dim_category', count(*) + 1 FROM categories
    UNION ALL SELECT 'dim_actor', count(*) FROM src_actor
    UNION ALL SELECT 'dim_film', count(*) FROM src_film
    UNION ALL SELECT 'bridge_film_actor', count(*) FROM casts
    UNION ALL SELECT 'dim_store', count(*) FROM src_store
    UNION ALL SELECT 'dim_staff', count(*) FROM src_staff
    UNION ALL SELECT 'dim_customer', count(*) FROM customers
)
