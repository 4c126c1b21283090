WITH people AS (
    SELECT 'customer' AS person_type, customer_id AS person_id, email AS given FROM customers
    UNION ALL SELECT 'staff', staff_id, email FROM src_staff
)
SELECT person_type, person_id,
       CASE WHEN regexp_full_match(given, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}') THEN given END AS email,
       given IS NOT NULL AND email IS NULL AS email_cleared
FROM people
