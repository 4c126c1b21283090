SELECT staff_id, first_name || ' ' || last_name AS full_name, s.store_id,
       sum(paid)::DECIMAL(28, 2) AS total_revenue, count(*) AS handled_payments
FROM loaded_payments JOIN src_staff s USING (staff_id)
WHERE s.store_id IN (SELECT store_id FROM src_store) GROUP BY ALL
ORDER BY total_revenue DESC, staff_id
