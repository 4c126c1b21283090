SELECT dayname(rental_date) AS rental_day_name,
       CASE WHEN year(return_date) BETWEEN 2005 AND 2010 THEN dayname(return_date) END AS return_day_name,
       count(*) AS total_rentals, count(*) FILTER (is_late) AS late_returns
FROM loaded_rentals GROUP BY ALL
