SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS order_count,
    count(*) FILTER (order_status = 'CANCELLED') / order_count AS cancellation_rate,
    count(*) FILTER (is_refunded) / order_count AS refund_rate,
    count(*) FILTER (is_shipped) AS shipped_orders,
    count(*) FILTER (is_delayed) / nullif(shipped_orders, 0) AS delay_rate
FROM (
    SELECT *,
        order_id IN (SELECT order_id FROM current_payments WHERE payment_status = 'REFUNDED')
            AS is_refunded,
        order_id IN (SELECT order_id FROM current_shipments) AS is_shipped,
        order_id IN (
            SELECT order_id FROM current_shipments
            WHERE shipment_status = 'DELIVERED' AND actual_delivery_date > expected_delivery_date
                OR shipment_status IN ('PROCESSING', 'IN_TRANSIT')
                    AND expected_delivery_date < DATE '2025-01-01'
        ) AS is_delayed
    FROM current_orders
)
WHERE order_date IS NOT NULL
    AND order_status IN ('PENDING', 'CONFIRMED', 'SHIPPED', 'DELIVERED', 'CANCELLED')
GROUP BY 1
