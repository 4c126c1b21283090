WITH
early_customers AS (SELECT customer_id FROM src_customer WHERE last_update < '2010-01-01'),
early_rentals AS (
    SELECT * FROM src_rental WHERE last_update < '2010-01-01'
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
),
with_copy AS (
    SELECT r.* FROM early_rentals r
    JOIN src_inventory USING (inventory_id) JOIN film_keys USING (film_id) JOIN store_keys USING (store_id)
),
first_rentals AS (
    SELECT * FROM with_copy SEMI JOIN early_customers USING (customer_id) SEMI JOIN src_staff USING (staff_id)
    WHERE year(rental_date) BETWEEN 2005 AND 2010
),
first_payments AS (
    SELECT * FROM payments p
    SEMI JOIN early_customers USING (customer_id) SEMI JOIN src_staff USING (staff_id)
    SEMI JOIN with_copy USING (rental_id)
    WHERE p.last_update < '2010-01-01' AND year(payment_date) BETWEEN 2005 AND 2010
),
runs (run_number, table_name, inserted_rows, updated_rows) AS (
    SELECT 1, 'fact_rental', count(*), 0 FROM first_rentals
    UNION ALL SELECT 1, 'fact_payment', count(*), 0 FROM first_payments
    UNION ALL SELECT 2, 'fact_payment', count(*), 0 FROM loaded_payments ANTI JOIN first_payments USING (payment_id)
    UNION ALL SELECT 2, 'fact_rental', count(*), (
        SELECT count(*) FROM first_rentals f JOIN rentals r USING (rental_id)
        WHERE f.return_date IS DISTINCT FROM r.return_date
    )
    FROM loaded_rentals ANTI JOIN first_rentals USING (rental_id)
)
SELECT *, (sum(inserted_rows) OVER (PARTITION BY table_name ORDER BY run_number))::BIGINT AS row_count FROM runs
