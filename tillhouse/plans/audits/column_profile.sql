WITH cells (dataset, column_name, value) AS (
    SELECT 'customers', * FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT] FROM customers) ON COLUMNS(*))
    UNION ALL SELECT 'products', * FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT] FROM products) ON COLUMNS(*))
    UNION ALL SELECT 'order_headers', *
        FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT] FROM order_headers) ON COLUMNS(*))
    UNION ALL SELECT 'order_items', *
        FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT] FROM order_items) ON COLUMNS(*))
    UNION ALL SELECT 'payments', * FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT] FROM payments) ON COLUMNS(*))
    UNION ALL SELECT 'shipments', *
        FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT] FROM shipments) ON COLUMNS(*))
    UNION ALL SELECT 'campaigns', *
        FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT] FROM campaigns) ON COLUMNS(*))
    UNION ALL SELECT 'campaign_customers', *
        FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT] FROM campaign_customers) ON COLUMNS(*))
    UNION ALL SELECT 'campaign_performance', *
        FROM (UNPIVOT (SELECT [COLUMNS(*)::TEXT] FROM campaign_performance) ON COLUMNS(*))
)
SELECT dataset, column_name, sum(n)::BIGINT AS row_count,
    coalesce(max(n) FILTER (value IS NULL), 0) AS null_count,
    count(value) AS distinct_count,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
    max(n) = 1 AS is_unique
FROM (SELECT dataset, column_name, value[1] AS value, count(*) AS n FROM cells GROUP BY ALL)
GROUP BY ALL
