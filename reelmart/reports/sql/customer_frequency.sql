SELECT customer_id, total_rentals, active_days,
       ((200 * span + gaps) // (2 * gaps) * 0.01)::DECIMAL(18, 2) AS avg_gap_days
FROM (
    SELECT customer_id, count(*) AS total_rentals, count(DISTINCT rental_date::DATE) AS active_days,
           max(rental_date::DATE) - min(rental_date::DATE) AS span, nullif(count(*) - 1, 0) AS gaps
    FROM loaded_rentals GROUP BY customer_id
)
