WITH by_state AS (
    SELECT coalesce(state, 'UNKNOWN') AS state, date_trunc('month', order_date)::DATE AS month_start,
        total_amount
    FROM sales LEFT JOIN current_customers USING (customer_id)
), amounts AS (
    SELECT 'state' AS scope, * FROM by_state
    UNION ALL SELECT 'overall', 'ALL', month_start, total_amount FROM by_state
), months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM by_state
), monthly AS (
    SELECT scope, state, month_start, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue
    FROM (FROM (SELECT DISTINCT scope, state FROM amounts), months)
    LEFT JOIN amounts USING (scope, state, month_start)
    GROUP BY ALL
)
SELECT *, (revenue - lag(revenue) OVER in_time)::DECIMAL(28, 2) AS revenue_change,
    revenue_change::DOUBLE / nullif(lag(revenue) OVER in_time, 0) AS growth,
    avg(revenue) OVER (in_time ROWS 2 PRECEDING) AS moving_average
FROM monthly
WINDOW in_time AS (PARTITION BY scope, state ORDER BY month_start)
