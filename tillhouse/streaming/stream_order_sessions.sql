WITH placements AS (
    SELECT *,
        created_at > lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at)
            + INTERVAL 30 MINUTE AS follows_pause
    FROM (SELECT DISTINCT order_id, customer_id, created_at FROM order_headers)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT customer_id, min(created_at) AS session_start, max(created_at) AS session_end,
    count(*) AS order_count
FROM (
    SELECT *,
        count(*) FILTER (follows_pause) OVER (PARTITION BY customer_id ORDER BY created_at) AS pauses
    FROM placements
)
GROUP BY customer_id, pauses
