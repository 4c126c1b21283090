SELECT customer_key, customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       email, location_key, active,
       create_date::DATE AS eff_start_date, NULL::DATE AS eff_end_date, true AS is_current
FROM customers JOIN customer_keys USING (customer_id) LEFT JOIN located_addresses USING (address_id)
