WITH verdicts AS (
    SELECT 'fact_rental' AS table_name, NULL AS paid, CASE
        WHEN rental_date IS NULL THEN 'undated'
        WHEN NOT in_calendar THEN 'outside_calendar'
        WHEN customer_key IS NULL THEN 'unknown_customer'
        WHEN staff_key IS NULL THEN 'unknown_staff'
        WHEN film_id IS NULL THEN 'unknown_copy'
        WHEN film_key IS NULL THEN 'unknown_film'
        WHEN store_key IS NULL THEN 'unknown_store'
    END AS reject_rule
    FROM keyed_rentals
    UNION ALL
    SELECT 'fact_payment', paid, CASE
        WHEN NOT in_calendar THEN 'outside_calendar'
        WHEN customer_key IS NULL THEN 'unknown_customer'
        WHEN staff_key IS NULL THEN 'unknown_staff'
        WHEN rental_id IS NULL THEN 'no_rental'
        WHEN rental_id NOT IN (SELECT rental_id FROM src_rental) THEN 'unknown_rental'
        WHEN film_id IS NULL THEN 'unknown_copy'
        WHEN film_key IS NULL THEN 'unknown_film'
        WHEN store_key IS NULL THEN 'unknown_store'
    END
    FROM keyed_payments
)
SELECT table_name, reject_rule, count(*) AS rejected_rows, sum(paid)::DECIMAL(28, 2) AS rejected_amount
FROM verdicts WHERE reject_rule IS NOT NULL GROUP BY ALL
