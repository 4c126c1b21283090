SELECT *, eff_end_date IS NULL AS is_current FROM customer_versions
