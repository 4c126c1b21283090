WITH dangling (table_name, column_name, missing_id, record_id) AS (
    SELECT 'src_rental', 'customer_id', customer_id, rental_id FROM rentals ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'src_rental', 'staff_id', staff_id, rental_id FROM rentals ANTI JOIN src_staff USING (staff_id)
    UNION ALL SELECT 'src_rental', 'inventory_id', inventory_id, rental_id
        FROM rentals ANTI JOIN src_inventory USING (inventory_id)
    UNION ALL SELECT 'src_payment', 'customer_id', customer_id, payment_id
        FROM payments ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'src_payment', 'staff_id', staff_id, payment_id
        FROM payments ANTI JOIN src_staff USING (staff_id)
    UNION ALL SELECT 'src_payment', 'rental_id', rental_id, payment_id
        FROM payments ANTI JOIN rentals USING (rental_id)
    UNION ALL SELECT 'src_inventory', 'film_id', film_id, inventory_id
        FROM src_inventory ANTI JOIN src_film USING (film_id)
    UNION ALL SELECT 'src_inventory', 'store_id', store_id, inventory_id
        FROM src_inventory ANTI JOIN src_store USING (store_id)
)
SELECT table_name, column_name, missing_id, count(*) AS record_count, min(record_id) AS first_record_id
FROM dangling WHERE missing_id IS NOT NULL GROUP BY ALL
