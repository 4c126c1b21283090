SELECT staff_id, first_name || ' ' || last_name AS full_name,
       (SELECT count(*) FROM loaded_rentals r WHERE r.staff_id = s.staff_id) AS total_rentals,
       (SELECT count(*) FROM loaded_payments p WHERE p.staff_id = s.staff_id) AS total_payments
FROM src_staff s
