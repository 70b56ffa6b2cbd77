WITH baskets AS (
    SELECT order_id, count(*) AS lines, coalesce(sum(total_price), 0) AS total
    FROM order_items WHERE order_id IS NOT NULL GROUP BY 1
), header_counts AS (
    SELECT count(*) AS order_rows,
        count(*) - count(DISTINCT [order_id]) AS duplicate_order_ids,
        count(*) - count(COLUMNS(*)) AS "nulls:order_headers.\0",
        count(*) - count(*) FILTER (
            order_status IN ('PENDING', 'CONFIRMED', 'SHIPPED', 'DELIVERED', 'CANCELLED')
        ) AS bad_status,
        count(*) FILTER (total_amount <= 0) AS nonpositive_total,
        count(*) FILTER (updated_at < created_at) AS reversed_orders
    FROM order_headers
), item_counts AS (
    SELECT count(*) AS item_rows,
        count(*) - count(DISTINCT [order_item_id]) AS duplicate_item_ids,
        count(*) - count(DISTINCT [order_id, product_id]) AS duplicate_products,
        count(*) - count(COLUMNS(*)) AS "nulls:order_items.\0",
        count(*) - count(*) FILTER (total_price = quantity * unit_price::DECIMAL(28, 2))
            AS line_mismatch,
        count(*) FILTER (quantity <= 0) AS nonpositive_quantity,
        count(*) FILTER (unit_price <= 0) AS nonpositive_unit_price,
        count(*) FILTER (updated_at < created_at) AS reversed_items
    FROM order_items
)
FROM (
    UNPIVOT header_counts ON COLUMNS(*) INTO NAME metric VALUE metric_value
    UNION ALL UNPIVOT item_counts ON COLUMNS(*)
    UNION ALL SELECT 'unknown_customers', count(DISTINCT [customer_id])
        FROM order_headers ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'unknown_orders', count(DISTINCT [order_id])
        FROM order_items ANTI JOIN order_headers USING (order_id)
    UNION ALL SELECT 'unknown_product_rows', count(*)
        FROM order_items ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'total_mismatch', count(*)
        FROM order_headers JOIN baskets USING (order_id) WHERE total IS DISTINCT FROM total_amount
    UNION ALL SELECT 'status:' || order_status, count(*) FROM order_headers GROUP BY 1
    UNION ALL SELECT 'items:' || lines, count(*) FROM baskets GROUP BY 1
)
WHERE metric IS NOT NULL
