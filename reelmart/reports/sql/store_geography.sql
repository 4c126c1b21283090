SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       country, city, count(*) AS stores, sum(total_rentals)::BIGINT AS total_rentals,
       sum(total_revenue)::DECIMAL(28, 2) AS total_revenue
FROM store_totals GROUP BY ROLLUP (country, city) HAVING count(*) > 0
