SELECT coalesce(sum(paid), 0)::DECIMAL(28, 2) AS total_revenue,
       (SELECT count(*) FROM loaded_rentals) AS total_rentals,
       (SELECT count(*) FROM customers) AS total_customers,
       (SELECT count(*) FROM src_film) AS total_films,
       (SELECT count(*) FROM src_store) AS total_stores,
       (SELECT count(*) FROM src_staff) AS total_staff
FROM loaded_payments
