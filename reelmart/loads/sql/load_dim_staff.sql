SELECT staff_key, staff_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       email, store_key, active
FROM src_staff JOIN staff_keys USING (staff_id) LEFT JOIN store_keys USING (store_id)
