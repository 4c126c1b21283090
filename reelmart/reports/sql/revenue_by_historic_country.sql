WITH
first_addresses AS (SELECT customer_id, arg_min(address_id, day) AS address_id FROM customer_days GROUP BY 1),
attributed (payment_date, address_id, paid_then, paid_now) AS (
    SELECT payment_date, coalesce(d.address_id, f.address_id), paid, 0
    FROM loaded_payments p
    JOIN first_addresses f ON f.customer_id = p.customer_id
    ASOF LEFT JOIN customer_days d ON d.customer_id = p.customer_id AND p.payment_date::DATE >= d.day
    UNION ALL SELECT payment_date, address_id, 0, paid FROM loaded_payments JOIN customers USING (customer_id)
)
SELECT year(payment_date)::INTEGER AS year, country,
       sum(paid_then)::DECIMAL(28, 2) AS revenue_then, sum(paid_now)::DECIMAL(28, 2) AS revenue_now
FROM attributed LEFT JOIN addresses USING (address_id) GROUP BY ALL
