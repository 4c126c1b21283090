SELECT payment_id, p.customer_id, eff_start_date, email, address_id, active
FROM payments p
ASOF LEFT JOIN customer_versions v ON v.customer_id = p.customer_id AND p.payment_date::DATE >= v.eff_start_date
