FROM order_headers
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND updated_at IS NOT NULL AND total_amount > 0
    AND order_status IN ('PENDING', 'CONFIRMED', 'SHIPPED', 'DELIVERED', 'CANCELLED')
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, customer_id DESC, order_date DESC, order_status DESC,
        total_amount DESC, created_at DESC, batch_date DESC
) = 1
