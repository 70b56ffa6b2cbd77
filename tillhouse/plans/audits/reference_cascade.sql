WITH order_links AS (
    SELECT o.*, IF(c.customer_id IS NULL, NULL, c.email IS NULL) AS parent_quarantined
    FROM current_orders o LEFT JOIN current_customers c ON c.customer_id = o.customer_id
), order_states AS (
    SELECT order_id, coalesce(total_amount <= 0 OR parent_quarantined, true) AS quarantined
    FROM order_links
), links (dataset, record_id, field_name, parent_id, parent_quarantined) AS (
    SELECT 'order_headers', order_id, 'customer_id', customer_id, parent_quarantined FROM order_links
    UNION ALL SELECT 'order_items', order_item_id, 'product_id', i.product_id,
        IF(p.product_id IS NULL, NULL, coalesce(p.unit_price < 0, true))
        FROM current_items i LEFT JOIN current_products p ON p.product_id = i.product_id
    UNION ALL SELECT 'order_items', order_item_id, 'order_id', order_id, quarantined
        FROM current_items LEFT JOIN order_states USING (order_id)
    UNION ALL SELECT 'payments', payment_id, 'order_id', order_id, quarantined
        FROM current_payments LEFT JOIN order_states USING (order_id)
    UNION ALL SELECT 'shipments', shipment_id, 'order_id', order_id, quarantined
        FROM current_shipments LEFT JOIN order_states USING (order_id)
)
SELECT dataset, record_id, field_name, parent_id,
    CASE WHEN parent_id IS NULL THEN 'missing' WHEN parent_quarantined IS NULL THEN 'orphan'
        ELSE 'parent_quarantined' END AS reason
FROM links WHERE parent_quarantined IS NOT FALSE
