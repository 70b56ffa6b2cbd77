SELECT shipment_id, order_id, shipment_status, expected_delivery_date, actual_delivery_date,
    updated_at, rows_seen, first_batch, last_batch
FROM current_shipments
JOIN (
    SELECT shipment_id, count(*) AS rows_seen, min(batch_date) AS first_batch,
        max(batch_date) AS last_batch
    FROM shipments GROUP BY 1
) USING (shipment_id)
