WITH observed AS (
    SELECT field_name, field_value, count(*) AS n
    FROM (
        SELECT 'customer_status' AS field_name, customer_status AS field_value FROM current_customers
        UNION ALL SELECT 'product_status', product_status FROM current_products
        UNION ALL SELECT 'order_status', order_status FROM current_orders
        UNION ALL SELECT 'payment_method', payment_method FROM current_payments
        UNION ALL SELECT 'channel', channel FROM current_campaigns
        UNION ALL SELECT 'campaign_status', campaign_status FROM current_campaigns
    )
    WHERE field_value IS NOT NULL GROUP BY ALL
), declared AS (
    SELECT *, accepted_value AS field_value FROM accepted_values
    WHERE field_name IN ('customer_status', 'product_status', 'order_status', 'payment_method',
        'channel', 'campaign_status')
)
SELECT field_name, field_value, coalesce(n, 0) AS row_count,
    coalesce(row_count / total, 0) AS observed_share,
    accepted_value IS NOT NULL AS accepted, declared_share,
    IF(total IS NULL, coalesce(declared_share, 0) > 0.02,
        abs(row_count - coalesce(declared_share, 0) * total) > 0.02 * total) AS drifted
FROM (
    SELECT *, (sum(n) OVER (PARTITION BY field_name))::BIGINT AS total
    FROM observed FULL JOIN declared USING (field_name, field_value)
)
