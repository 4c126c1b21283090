SELECT * FROM dimension_sizes
UNION ALL SELECT 'fact_rental', count(*) FROM loaded_rentals
UNION ALL SELECT 'fact_payment', count(*) FROM loaded_payments
