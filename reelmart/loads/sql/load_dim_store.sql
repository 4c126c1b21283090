SELECT store_key, s.store_id, location_key, m.first_name || ' ' || m.last_name AS manager_name
FROM src_store s
JOIN store_keys USING (store_id)
LEFT JOIN located_addresses USING (address_id)
LEFT JOIN src_staff m ON m.staff_id = s.manager_staff_id
