WITH
runs (run_number, cutoff) AS (VALUES (1, TIMESTAMP '2010-01-01'), (2, TIMESTAMP 'infinity')),
known_customers AS (
    SELECT run_number, c.* FROM src_customer c JOIN runs ON last_update < cutoff
    QUALIFY row_number() OVER (PARTITION BY run_number, customer_id ORDER BY last_update DESC) = 1
),
known_rentals AS (
    SELECT run_number, r.* FROM src_rental r JOIN runs ON last_update < cutoff
    QUALIFY row_number() OVER (PARTITION BY run_number, rental_id ORDER BY last_update DESC) = 1
),
known_payments AS (SELECT run_number, p.* FROM payments p JOIN runs ON last_update < cutoff),
with_copy AS (
    SELECT r.* FROM known_rentals r
    JOIN src_inventory USING (inventory_id) JOIN film_keys USING (film_id) JOIN store_keys USING (store_id)
),
stored_rentals AS (
    SELECT rental_id, min(run_number) AS first_run, arg_min(rental_date, run_number) AS stored_date
    FROM with_copy SEMI JOIN known_customers USING (run_number, customer_id) SEMI JOIN src_staff USING (staff_id)
    WHERE year(rental_date) BETWEEN 2005 AND 2010 GROUP BY ALL
),
stored_payments AS (
    SELECT payment_id, min(run_number) AS first_run
    FROM known_payments SEMI JOIN known_customers USING (run_number, customer_id) SEMI JOIN src_staff USING (staff_id)
    SEMI JOIN with_copy USING (run_number, rental_id)
    WHERE year(payment_date) BETWEEN 2005 AND 2010 AND amount > 0 GROUP BY ALL
),
parts (run_number, metric, in_source, is_kept) AS (
    SELECT run_number, unnest(['rental_rows', 'returned_rentals']), unnest([1, (return_date IS NOT NULL)::INTEGER]),
           first_run <= run_number AND unnest([true, return_date >= stored_date])
    FROM known_rentals LEFT JOIN stored_rentals USING (rental_id)
    UNION ALL SELECT run_number, unnest(['payment_rows', 'payment_amount']), unnest([1, amount]), first_run <= run_number
    FROM known_payments LEFT JOIN stored_payments USING (payment_id)
    UNION ALL SELECT run_number, 'customer_emails', (email IS NOT NULL)::INTEGER,
           regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}')
    FROM known_customers
    UNION ALL SELECT run_number,
           unnest(['rental_rows', 'returned_rentals', 'payment_rows', 'payment_amount', 'customer_emails']), 0, true
    FROM runs
)
SELECT run_number, metric, sum(in_source)::DECIMAL(28, 2) AS source_value,
       sum(in_source) FILTER (is_kept)::DECIMAL(28, 2) AS target_value,
       (source_value - target_value)::DECIMAL(28, 2) AS difference
FROM parts GROUP BY run_number, metric
