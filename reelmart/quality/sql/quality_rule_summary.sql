WITH facts AS (
    SELECT customer_key, film_key FROM keyed_rentals UNION ALL SELECT customer_key, film_key FROM keyed_payments
)
SELECT 'DQ-01' AS rule_id, count(*) AS checked_rows, count(*) - count(rental_date) AS failed_rows FROM rentals
UNION ALL SELECT 'DQ-02', count(*), count(*) FILTER (return_date < rental_date) FROM rentals
UNION ALL SELECT 'DQ-03', count(*), count(*) FILTER (amount IS NULL OR amount <= 0) FROM payments
UNION ALL SELECT 'DQ-04', count(*), count(*) - count(customer_key) FROM facts
UNION ALL SELECT 'DQ-05', count(*), count(*) - count(film_key) FROM facts
UNION ALL SELECT 'DQ-06', count(*), count(*) FILTER (rental_rate <= 0) FROM src_film
UNION ALL SELECT 'DQ-07', count(*), count(*) - count(DISTINCT payment_id) FROM src_payment
UNION ALL SELECT 'DQ-08', count(*), count(*) - count(DISTINCT rental_id) FROM src_rental
UNION ALL SELECT 'DQ-09', count(*),
    count(*) FILTER (NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}')) FROM customers
UNION ALL SELECT 'DQ-10', count(*), count(*) - count(category_key) FROM films
ORDER BY rule_id
