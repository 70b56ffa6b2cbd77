WITH shipment_counts AS (
    SELECT count(*) AS shipment_rows,
        count(*) - count(DISTINCT [shipment_id]) AS duplicate_shipment_ids,
        count(*) - count(DISTINCT [order_id]) AS duplicate_order_ids,
        count(*) - count(COLUMNS(*)) AS "nulls:\0",
        count(*) FILTER (shipment_status = 'DELIVERED' AND actual_delivery_date IS NULL)
            AS delivered_without_date,
        count(actual_delivery_date) FILTER (shipment_status IN ('IN_TRANSIT', 'PROCESSING'))
            AS undelivered_with_date,
        count(*) FILTER (expected_delivery_date < shipment_date) AS expected_before_shipped,
        count(*) FILTER (shipment_status = 'DELIVERED' AND actual_delivery_date < shipment_date)
            AS delivered_before_shipped,
        count(*) FILTER (updated_at < created_at) AS reversed
    FROM shipments
), pair_counts AS (
    SELECT count(*) FILTER (shipment_date < order_date) AS shipped_before_order,
        count(*) - count(*) FILTER (
            order_status || '/' || shipment_status
                IN ('CONFIRMED/PROCESSING', 'SHIPPED/IN_TRANSIT', 'DELIVERED/DELIVERED')
        ) AS status_mismatch
    FROM shipments JOIN order_headers USING (order_id)
)
FROM (
    UNPIVOT shipment_counts ON COLUMNS(*) INTO NAME metric VALUE metric_value
    UNION ALL UNPIVOT pair_counts ON COLUMNS(*)
    UNION ALL SELECT 'eligible_order_rows', count(*)
        FROM order_headers WHERE order_status IN ('CONFIRMED', 'SHIPPED', 'DELIVERED')
    UNION ALL SELECT 'ineligible_shipped', count(*)
        FROM order_headers SEMI JOIN shipments USING (order_id)
        WHERE order_status IN ('PENDING', 'CANCELLED')
    UNION ALL SELECT 'unknown_orders', count(DISTINCT [order_id])
        FROM shipments ANTI JOIN order_headers USING (order_id)
    UNION ALL SELECT 'bad_status', count(*) FROM shipments
        ANTI JOIN accepted_values ON field_name = 'shipment_status' AND accepted_value = shipment_status
    UNION ALL SELECT 'bad_carrier', count(*) FROM shipments
        ANTI JOIN accepted_values ON field_name = 'carrier' AND accepted_value = carrier
    UNION ALL SELECT 'status:' || shipment_status, count(*) FROM shipments GROUP BY 1
    UNION ALL SELECT 'carrier:' || carrier, count(*) FROM shipments GROUP BY 1
    UNION ALL SELECT 'window:' || (expected_delivery_date - shipment_date), count(*)
        FROM shipments GROUP BY 1
)
WHERE metric IS NOT NULL
