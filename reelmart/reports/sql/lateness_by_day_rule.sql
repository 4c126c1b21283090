SELECT store_id, count(*) AS returned_rentals,
       count(*) FILTER (is_late) AS late_elapsed, count(*) FILTER (midnights > rental_duration) AS late_calendar,
       sum(days_overdue)::BIGINT AS overdue_elapsed,
       sum(greatest(midnights - rental_duration, 0))::BIGINT AS overdue_calendar
FROM (SELECT *, return_date::DATE - rental_date::DATE AS midnights FROM loaded_rentals WHERE return_date IS NOT NULL)
GROUP BY store_id
