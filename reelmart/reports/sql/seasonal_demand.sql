SELECT CASE grouping(quarter, month_number) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' ELSE 'total' END AS level,
       quarter, month_number, count(*) AS total_rentals
FROM (SELECT quarter(rental_date)::INTEGER AS quarter, month(rental_date)::INTEGER AS month_number FROM loaded_rentals)
GROUP BY ROLLUP (quarter, month_number) HAVING count(*) > 0
