WITH stored AS (
    SELECT * FROM src_customer WHERE last_update < '2010-01-01'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1
)
SELECT row_number() OVER (ORDER BY s.customer_id IS NULL, c.customer_id) AS customer_key,
       c.customer_id, c.first_name, c.last_name, c.email, c.address_id, c.active,
       CASE
           WHEN s.customer_id IS NULL THEN 'inserted'
           WHEN c.first_name <> s.first_name OR c.last_name <> s.last_name OR c.email IS DISTINCT FROM s.email
               OR c.address_id <> s.address_id OR c.active <> s.active THEN 'updated'
           ELSE 'unchanged'
       END AS change_type
FROM customers c LEFT JOIN stored s ON s.customer_id = c.customer_id
