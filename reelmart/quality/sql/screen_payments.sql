SELECT payment_id, amount,
       CASE
           WHEN paid <= 0 THEN 'DQ-03'
           WHEN customer_key IS NULL THEN 'DQ-04'
           WHEN film_key IS NULL THEN 'DQ-05'
       END AS reject_rule,
       skipped_rows
FROM keyed_payments
JOIN (SELECT payment_id, count(*) - 1 AS skipped_rows FROM src_payment GROUP BY payment_id) USING (payment_id)
