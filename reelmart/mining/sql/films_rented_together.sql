WITH
contents AS (SELECT DISTINCT customer_id, store_id, rental_date, film_id FROM loaded_rentals),
per_film AS (SELECT film_id, count(*) AS checkouts FROM contents GROUP BY film_id),
pairs AS (
    SELECT a.film_id AS film_id_a, b.film_id AS film_id_b, count(*) AS pair_checkouts
    FROM contents a JOIN contents b USING (customer_id, store_id, rental_date)
    WHERE a.film_id < b.film_id GROUP BY ALL HAVING count(*) >= 2
)
SELECT pairs.*, a.checkouts AS checkouts_a, b.checkouts AS checkouts_b,
       pair_checkouts::DOUBLE * (SELECT count(DISTINCT (customer_id, store_id, rental_date)) FROM contents)
           / (a.checkouts::DOUBLE * b.checkouts) AS lift
FROM pairs JOIN per_film a ON a.film_id = film_id_a JOIN per_film b ON b.film_id = film_id_b
