SELECT *, count(*) AS shipment_count
FROM (
    SELECT order_status, shipment_status, actual_delivery_date IS NOT NULL AS has_delivery_date,
        CASE order_status WHEN 'CONFIRMED' THEN 'PROCESSING' WHEN 'SHIPPED' THEN 'IN_TRANSIT'
            WHEN 'DELIVERED' THEN 'DELIVERED' END AS expected_status,
        CASE WHEN shipment_status = expected_status
            THEN IF(order_status = 'DELIVERED', has_delivery_date, NOT has_delivery_date)
            ELSE false END AS conforms
    FROM current_shipments JOIN current_orders USING (order_id)
    WHERE order_status IN ('PENDING', 'CONFIRMED', 'SHIPPED', 'DELIVERED', 'CANCELLED')
)
GROUP BY ALL
