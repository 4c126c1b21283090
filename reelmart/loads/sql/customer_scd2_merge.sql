-- Versions that the first batch opens are numbered first; all are numbered by customer and start.
WITH
early_days AS (
    SELECT *, last_update::DATE AS day FROM src_customer WHERE last_update < '2010-01-01'
),
first_batch AS (SELECT customer_id, max(day) AS last_day FROM early_days GROUP BY customer_id)
SELECT row_number() OVER (
           ORDER BY coalesce(eff_start_date > last_day, true), customer_id, eff_start_date
       ) AS customer_key,
       customer_id, email, address_id, active, eff_start_date, eff_end_date, eff_end_date IS NULL AS is_current
FROM customer_versions LEFT JOIN first_batch USING (customer_id)
