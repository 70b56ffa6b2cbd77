SELECT order_item_id, order_id, strftime(order_date, '%Y%m%d')::INT AS date_key,
    coalesce(c.customer_id, 'UNKNOWN') AS customer_id, coalesce(p.product_id, 'UNKNOWN') AS product_id,
    coalesce(state, 'UNKNOWN') AS state, coalesce(category, 'UNKNOWN') AS category,
    order_status, quantity, total_price AS booked,
    IF(order_status = 'CANCELLED', 0, total_price) AS revenue
FROM sound_lines l JOIN current_orders o USING (order_id)
LEFT JOIN current_customers c ON c.customer_id = o.customer_id
LEFT JOIN current_products p ON p.product_id = l.product_id
WHERE order_date IS NOT NULL
    AND order_status IN ('PENDING', 'CONFIRMED', 'SHIPPED', 'DELIVERED', 'CANCELLED')
