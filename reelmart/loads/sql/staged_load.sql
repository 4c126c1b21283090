WITH
judged AS (
    SELECT *, coalesce(
        amount > 0
        AND customer_id IN (SELECT customer_id FROM src_customer)
        AND rental_id IN (SELECT rental_id FROM src_rental),
        false
    ) AS sound
    FROM src_payment
),
offers AS (
    SELECT DISTINCT 'screened' AS batch_name, * FROM judged WHERE sound
    UNION ALL SELECT 'raw', * FROM judged
)
-- The raw batch passes only if it equals the screened one, so the live table is the same after both.
SELECT batch_name, count(payment_id) AS staged_rows,
       count(payment_id) - count(DISTINCT payment_id) AS repeated_rows,
       count(*) FILTER (NOT sound) AS bad_rows,
       repeated_rows = 0 AND bad_rows = 0 AS published,
       (SELECT count(*) FROM offers o WHERE o.batch_name = 'screened') AS live_rows,
       (SELECT coalesce(sum(o.amount), 0) FROM offers o WHERE o.batch_name = 'screened')::DECIMAL(28, 2)
           AS live_amount
FROM (VALUES ('screened'), ('raw')) AS names (batch_name) LEFT JOIN offers USING (batch_name)
GROUP BY batch_name
