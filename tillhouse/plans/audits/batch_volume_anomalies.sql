WITH deliveries (dataset, batch_date, n) AS (
    SELECT 'customers', batch_date, count(*) FROM customers GROUP BY 2
    UNION ALL SELECT 'products', batch_date, count(*) FROM products GROUP BY 2
    UNION ALL SELECT 'order_headers', batch_date, count(*) FROM order_headers GROUP BY 2
    UNION ALL SELECT 'order_items', batch_date, count(*) FROM order_items GROUP BY 2
    UNION ALL SELECT 'payments', batch_date, count(*) FROM payments GROUP BY 2
    UNION ALL SELECT 'shipments', batch_date, count(*) FROM shipments GROUP BY 2
    UNION ALL SELECT 'campaigns', batch_date, count(*) FROM campaigns GROUP BY 2
    UNION ALL SELECT 'campaign_customers', batch_date, count(*) FROM campaign_customers GROUP BY 2
    UNION ALL SELECT 'campaign_performance', batch_date, count(*) FROM campaign_performance GROUP BY 2
), days AS (
    SELECT dataset, min(batch_date) AS first_day,
        unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS batch_date
    FROM deliveries GROUP BY 1
), weeks AS (
    SELECT dataset, batch_date, coalesce(n, 0) AS row_count,
        IF(batch_date < first_day + 7, NULL, sum(row_count) OVER (
            PARTITION BY dataset ORDER BY batch_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        )) AS week_total
    FROM days LEFT JOIN deliveries USING (dataset, batch_date)
)
SELECT dataset, batch_date, row_count, week_total / 7 AS baseline,
    CASE WHEN week_total IS NULL THEN 'no_history' WHEN 14 * row_count < week_total THEN 'low'
        WHEN 7 * row_count > 2 * week_total THEN 'high' ELSE 'ok' END AS verdict
FROM weeks
