WITH RECURSIVE
contacts AS (
    SELECT customer_id, address_id::VARCHAR AS contact FROM src_customer
    UNION SELECT customer_id, lower(trim(email, ' ')) FROM src_customer WHERE contains(email, '@')
),
spokes AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY contact) AS hub FROM contacts),
links (a, b) AS (SELECT customer_id, hub FROM spokes UNION SELECT hub, customer_id FROM spokes),
-- Spread every id that has no smaller neighbour; the smallest one to arrive names the household.
reached (origin, customer_id) AS (
    (SELECT a, a FROM links GROUP BY a HAVING a <= min(b))
    UNION SELECT origin, b FROM reached JOIN links ON a = customer_id WHERE b > origin
)
SELECT customer_id, min(origin) AS household_id, count(*) OVER (PARTITION BY min(origin)) AS household_size
FROM reached GROUP BY customer_id
