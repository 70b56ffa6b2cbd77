WITH dispatched AS (
    SELECT order_id, order_date, order_status, count(shipment_id) AS shipment_count,
        min(shipment_date) FILTER (shipment_date >= order_date) AS first_dispatch
    FROM current_orders LEFT JOIN current_shipments USING (order_id)
    WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT date_trunc('month', order_date)::DATE AS month_start,
    count(*) FILTER (order_status = 'PENDING') AS pending,
    count(*) FILTER (order_status = 'CONFIRMED') AS confirmed,
    count(*) FILTER (order_status = 'SHIPPED') AS shipped,
    count(*) FILTER (order_status = 'DELIVERED') AS delivered,
    count(*) FILTER (order_status = 'CANCELLED') AS cancelled,
    count(*) - pending - confirmed - shipped - delivered - cancelled AS other_status,
    count(*) FILTER (order_status IN ('CONFIRMED', 'SHIPPED', 'DELIVERED') AND shipment_count = 0)
        AS unshipped,
    avg(first_dispatch - order_date) AS average_days_to_ship
FROM dispatched GROUP BY 1
