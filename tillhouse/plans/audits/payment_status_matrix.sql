SELECT *, count(*) AS payment_count
FROM (
    SELECT order_status, payment_method, coalesce(payment_retried, false) AS retried, payment_status,
        CASE WHEN order_status = 'CANCELLED' AND payment_method = 'COD' THEN 'CANCELLED'
            WHEN order_status = 'CANCELLED' THEN 'REFUNDED'
            WHEN payment_method = 'COD' AND order_status <> 'DELIVERED' THEN 'PENDING'
            ELSE 'COMPLETED' END AS expected_status,
        coalesce(payment_status = expected_status
            OR payment_status = 'FAILED' AND payment_method <> 'COD' AND order_status <> 'CANCELLED'
                AND NOT retried, false) AS conforms
    FROM current_payments JOIN current_orders USING (order_id)
    WHERE payment_method IN ('UPI', 'NET_BANKING', 'CARD', 'COD')
        AND order_status IN ('PENDING', 'CONFIRMED', 'SHIPPED', 'DELIVERED', 'CANCELLED')
)
GROUP BY ALL
