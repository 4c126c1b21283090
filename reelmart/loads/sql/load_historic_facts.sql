WITH
spans AS (
    SELECT *, CASE WHEN eff_start_date = min(eff_start_date) OVER (PARTITION BY customer_id) THEN DATE '-infinity'
                   ELSE eff_start_date END AS since
    FROM customer_versions
),
facts AS (
    SELECT customer_id, rental_date::DATE AS day, NULL AS paid FROM loaded_rentals
    UNION ALL SELECT customer_id, payment_date::DATE, paid FROM loaded_payments
)
SELECT s.customer_id, eff_start_date, eff_end_date, country, count(day) - count(paid) AS total_rentals,
       count(paid) AS total_payments, coalesce(sum(paid), 0)::DECIMAL(28, 2) AS total_revenue
FROM spans s
LEFT JOIN addresses USING (address_id)
LEFT JOIN facts f ON f.customer_id = s.customer_id AND day >= since AND day < coalesce(eff_end_date, DATE 'infinity')
GROUP BY ALL
