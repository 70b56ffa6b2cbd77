WITH frontiers AS (
    SELECT batch_date,
        max(max(updated_at)) OVER (
            ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS frontier
    FROM order_headers GROUP BY 1
), judged AS (
    SELECT *, updated_at::DATE AS event_date,
        coalesce(updated_at < frontier - INTERVAL 1 DAY, false) AS is_late
    FROM order_headers JOIN frontiers USING (batch_date) WHERE updated_at IS NOT NULL
)
SELECT event_date, count(*) FILTER (NOT is_late) AS timely_rows, count(*) FILTER (is_late) AS late_rows,
    (max(batch_date - event_date) FILTER (is_late))::INT AS max_delay_days
FROM judged GROUP BY 1
