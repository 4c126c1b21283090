SELECT strftime(day, '%Y%m%d')::INTEGER AS date_key, day AS full_date,
       (dayofweek(day) + 1)::INTEGER AS day_of_week, dayname(day) AS day_name,
       dayofmonth(day)::INTEGER AS day_of_month, dayofyear(day)::INTEGER AS day_of_year,
       weekofyear(day)::INTEGER AS week_of_year, month(day)::INTEGER AS month_number, monthname(day) AS month_name,
       quarter(day)::INTEGER AS quarter, year(day)::INTEGER AS year,
       isodow(day) >= 6 AS is_weekend, isodow(day) < 6 AS is_weekday, year(day)::INTEGER AS fiscal_year,
       coalesce(r.n, 0) AS total_rentals, coalesce(p.paid, 0)::DECIMAL(28, 2) AS total_revenue,
       coalesce(p.n, 0) AS payment_count
FROM calendar_days
LEFT JOIN (SELECT rental_date::DATE AS day, count(*) AS n FROM loaded_rentals GROUP BY 1) r USING (day)
LEFT JOIN (SELECT payment_date::DATE AS day, count(*) AS n, sum(paid) AS paid FROM loaded_payments GROUP BY 1) p
    USING (day)
