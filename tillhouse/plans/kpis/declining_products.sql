WITH lines AS (
    SELECT product_id, date_trunc('month', order_date)::DATE AS month_start, total_price FROM sold_lines
), months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM lines
), monthly AS (
    SELECT product_id, month_start, coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS revenue
    FROM (FROM (SELECT DISTINCT product_id FROM lines WHERE product_id IS NOT NULL), months)
    LEFT JOIN lines USING (product_id, month_start)
    GROUP BY ALL
)
SELECT *, lag(revenue, 3, 0) OVER in_time AS earlier_revenue,
    month_start = (SELECT max(month_start) FROM months) AS is_latest
FROM monthly
WINDOW in_time AS (PARTITION BY product_id ORDER BY month_start)
QUALIFY revenue < lag(revenue, 1, 0) OVER in_time
    AND lag(revenue, 1, 0) OVER in_time < lag(revenue, 2, 0) OVER in_time
    AND lag(revenue, 2, 0) OVER in_time < earlier_revenue
