WITH
monthly AS (
    SELECT store_id, month_start, coalesce(sum(paid), 0)::DECIMAL(28, 2) AS revenue, (revenue * 100)::HUGEINT AS cents
    FROM (
        SELECT store_id,
               unnest(generate_series(DATE '2005-01-01', DATE '2010-12-01', INTERVAL 1 MONTH))::DATE AS month_start
        FROM src_store
    )
    LEFT JOIN (SELECT store_id, date_trunc('month', payment_date)::DATE AS month_start, paid FROM loaded_payments)
        USING (store_id, month_start)
    GROUP BY store_id, month_start
),
compared AS (
    SELECT *, lag(cents, 1) OVER months AS month_ago, lag(cents, 12) OVER months AS year_ago
    FROM monthly WINDOW months AS (PARTITION BY store_id ORDER BY month_start)
)
SELECT store_id, month_start, revenue,
       (sum(revenue) OVER (PARTITION BY store_id, year(month_start) ORDER BY month_start))::DECIMAL(28, 2)
           AS year_to_date,
       (CASE WHEN month_ago > 0 THEN
           (20000 * (cents - month_ago) + sign(cents - month_ago) * month_ago) // (2 * month_ago)
       END::BIGINT * 0.01)::DECIMAL(18, 2) AS monthly_growth,
       (CASE WHEN year_ago > 0 THEN
           (20000 * (cents - year_ago) + sign(cents - year_ago) * year_ago) // (2 * year_ago)
       END::BIGINT * 0.01)::DECIMAL(18, 2) AS yearly_growth,
       (rank() OVER (PARTITION BY month_start ORDER BY revenue DESC))::INTEGER AS store_rank
FROM compared
