SELECT order_id, order_date, order_status, total_amount, paid.*, shipped.*,
    (delivered_on - order_date)::INT AS days_to_deliver
FROM current_orders o,
LATERAL (
    SELECT count(*) AS payment_count,
        coalesce(sum(payment_amount) FILTER (payment_status = 'COMPLETED' AND payment_amount > 0), 0)
            ::DECIMAL(28, 2) AS collected,
        coalesce(sum(payment_amount) FILTER (payment_status = 'REFUNDED' AND payment_amount > 0), 0)
            ::DECIMAL(28, 2) AS refunded
    FROM current_payments p WHERE p.order_id = o.order_id
) paid,
LATERAL (
    SELECT count(*) AS shipment_count, min(shipment_date) AS first_shipped,
        IF(count(actual_delivery_date) FILTER (shipment_status = 'DELIVERED') = count(*),
            max(actual_delivery_date), NULL) AS delivered_on
    FROM current_shipments s WHERE s.order_id = o.order_id
) shipped
