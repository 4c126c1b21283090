WITH activity AS (
    SELECT customer_id, (DATE '2011-01-01' - max(rental_date)::DATE)::INTEGER AS recency_days,
           count(*) AS total_rentals,
           (SELECT coalesce(sum(paid), 0) FROM loaded_payments p WHERE p.customer_id = r.customer_id)::DECIMAL(28, 2)
               AS total_spent
    FROM loaded_rentals r GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_rentals) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM activity
