WITH all_rows (dataset, batch_date, record_id, whole_row, reversed, codes, before_signup) AS (
    SELECT 'customers', batch_date, customer_id, to_json(t), updated_at < created_at,
        ['customer_status:' || customer_status], NULL FROM customers t
    UNION ALL SELECT 'products', batch_date, product_id, to_json(t), updated_at < created_at,
        ['product_status:' || product_status, 'category:' || category], NULL FROM products t
    UNION ALL SELECT 'order_headers', batch_date, order_id, to_json(t), updated_at < created_at,
        ['order_status:' || order_status],
        order_date < (SELECT min(signup_date) FROM customers c WHERE c.customer_id = t.customer_id)
        FROM order_headers t
    UNION ALL SELECT 'order_items', batch_date, order_item_id, to_json(t), updated_at < created_at,
        [], NULL FROM order_items t
    UNION ALL SELECT 'payments', batch_date, payment_id, to_json(t), updated_at < created_at,
        ['payment_method:' || payment_method, 'payment_status:' || payment_status], NULL FROM payments t
    UNION ALL SELECT 'shipments', batch_date, shipment_id, to_json(t), updated_at < created_at,
        ['shipment_status:' || shipment_status, 'carrier:' || carrier], NULL FROM shipments t
    UNION ALL SELECT 'campaigns', batch_date, campaign_id, to_json(t), updated_at < created_at,
        ['channel:' || channel, 'campaign_status:' || campaign_status], NULL FROM campaigns t
    UNION ALL SELECT 'campaign_customers', batch_date, id, to_json(t), updated_at < created_at,
        [], NULL FROM campaign_customers t
), monthly AS (
    SELECT dataset, date_trunc('month', batch_date)::DATE AS month_start, count(*) AS row_count,
        count(*) - count(record_id) AS missing_key,
        count(*) - count(DISTINCT whole_row) AS repeated_row,
        count(*) FILTER (reversed) AS reversed,
        count(*) FILTER (len(list_intersect(codes, accepted)) < len(codes)) AS bad_code,
        IF(dataset = 'order_headers', count(*) FILTER (before_signup), NULL) AS before_signup
    FROM all_rows, (SELECT list(field_name || ':' || accepted_value) AS accepted FROM accepted_values)
    GROUP BY 1, 2
)
SELECT dataset, month_start, check_name, row_count, violations,
    violations / row_count AS violation_share,
    IF(check_name = 'before_signup', 'warn', 'error') AS severity
FROM (
    UNPIVOT monthly ON missing_key, repeated_row, reversed, bad_code, before_signup
    INTO NAME check_name VALUE violations
)
