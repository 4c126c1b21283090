SELECT CASE grouping(year, quarter, month_number)
           WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total'
       END AS level,
       year, quarter, month_number, sum(paid)::DECIMAL(28, 2) AS total_revenue
FROM (
    SELECT year(payment_date)::INTEGER AS year, quarter(payment_date)::INTEGER AS quarter,
           month(payment_date)::INTEGER AS month_number, paid
    FROM loaded_payments
)
GROUP BY ROLLUP (year, quarter, month_number) HAVING count(*) > 0
