WITH
grid AS (
    SELECT store_id,
           unnest(generate_series(DATE '2005-01-01', DATE '2010-12-31', INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM src_store
),
starts AS (SELECT store_id, rental_date::DATE AS snapshot_date, count(*) AS n FROM loaded_rentals GROUP BY ALL),
ends AS (
    SELECT store_id, return_date::DATE AS snapshot_date, count(*) AS n
    FROM loaded_rentals WHERE return_date >= rental_date GROUP BY ALL
)
SELECT store_id, snapshot_date, coalesce(starts.n, 0) AS started, coalesce(ends.n, 0) AS returned,
       (sum(started - returned) OVER (PARTITION BY store_id ORDER BY snapshot_date))::BIGINT AS out_at_close
FROM grid LEFT JOIN starts USING (store_id, snapshot_date) LEFT JOIN ends USING (store_id, snapshot_date)
