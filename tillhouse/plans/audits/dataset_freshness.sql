WITH deliveries (dataset, batch_date, updated_at) AS (
    SELECT 'customers', batch_date, max(updated_at) FROM customers GROUP BY 2
    UNION ALL SELECT 'products', batch_date, max(updated_at) FROM products GROUP BY 2
    UNION ALL SELECT 'order_headers', batch_date, max(updated_at) FROM order_headers GROUP BY 2
    UNION ALL SELECT 'order_items', batch_date, max(updated_at) FROM order_items GROUP BY 2
    UNION ALL SELECT 'payments', batch_date, max(updated_at) FROM payments GROUP BY 2
    UNION ALL SELECT 'shipments', batch_date, max(updated_at) FROM shipments GROUP BY 2
    UNION ALL SELECT 'campaigns', batch_date, max(updated_at) FROM campaigns GROUP BY 2
    UNION ALL SELECT 'campaign_customers', batch_date, max(updated_at) FROM campaign_customers GROUP BY 2
), days AS (
    SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS as_of
    FROM deliveries
), grid AS (
    SELECT as_of,
        unnest(['customers', 'products', 'order_headers', 'order_items', 'payments', 'shipments',
            'campaigns', 'campaign_customers']) AS dataset
    FROM days
)
SELECT g.dataset, as_of, max(batch_date) AS last_batch, max(updated_at) AS newest_update,
    (epoch_us(as_of::TIMESTAMP) - epoch_us(newest_update)) // 1000000 AS age_seconds,
    age_seconds IS NULL OR age_seconds > 86400 AS stale
FROM grid g LEFT JOIN deliveries d ON d.dataset = g.dataset AND batch_date <= as_of
GROUP BY 1, 2
