SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       country, city, count(DISTINCT customer_id) AS customers, count(*) AS total_rentals
FROM loaded_rentals JOIN customers USING (customer_id) JOIN addresses USING (address_id)
GROUP BY ROLLUP (country, city) HAVING count(*) > 0
