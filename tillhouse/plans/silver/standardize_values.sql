WITH spellings AS (
    SELECT field_name, raw_value, count(*) AS row_count
    FROM (
        SELECT 'customer_status' AS field_name, customer_status AS raw_value FROM customers
        UNION ALL SELECT 'product_status', product_status FROM products
        UNION ALL SELECT 'category', category FROM products
        UNION ALL SELECT 'order_status', order_status FROM order_headers
        UNION ALL SELECT 'payment_method', payment_method FROM payments
        UNION ALL SELECT 'payment_status', payment_status FROM payments
        UNION ALL SELECT 'shipment_status', shipment_status FROM shipments
        UNION ALL SELECT 'carrier', carrier FROM shipments
        UNION ALL SELECT 'channel', channel FROM campaigns
        UNION ALL SELECT 'campaign_status', campaign_status FROM campaigns
    )
    WHERE raw_value IS NOT NULL GROUP BY ALL
), candidates AS (
    SELECT *,
        [translate(trim(text, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            FOR text IN [raw_value, accepted_value] || aliases] AS folded
    FROM spellings JOIN accepted_values USING (field_name)
), matched AS (
    SELECT field_name, raw_value, row_count,
        min(accepted_value) FILTER (accepted_value = raw_value) AS exact,
        min(accepted_value) FILTER (folded[1] = folded[2]) AS normalized,
        min(accepted_value) FILTER (list_contains(folded[3:], folded[1])) AS aliased
    FROM candidates GROUP BY ALL
)
SELECT field_name, raw_value, coalesce(exact, normalized, aliased) AS standard_value,
    CASE WHEN exact IS NOT NULL THEN 'exact' WHEN normalized IS NOT NULL THEN 'normalized'
        WHEN aliased IS NOT NULL THEN 'alias' ELSE 'unmatched' END AS match_kind,
    row_count
FROM matched
