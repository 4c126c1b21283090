SELECT grain, date_trunc(grain, rental_date)::DATE AS period_start, count(*) AS total_rentals
FROM (SELECT unnest(['day', 'week', 'month', 'year']) AS grain, rental_date FROM loaded_rentals) GROUP BY ALL
