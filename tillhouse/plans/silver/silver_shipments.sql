WITH checked AS (
    SELECT *, struct_update(t, batch_date := 0) AS content, concat_ws(',',
        IF(carrier NOT IN (SELECT accepted_value FROM accepted_values WHERE field_name = 'carrier'),
            'bad_carrier', NULL),
        IF(shipment_status NOT IN (SELECT accepted_value FROM accepted_values WHERE field_name =
            'shipment_status'), 'bad_status', NULL),
        IF(expected_delivery_date < shipment_date OR actual_delivery_date < shipment_date,
            'date_order', NULL),
        IF(shipment_status = 'DELIVERED' AND actual_delivery_date IS NULL,
            'delivered_without_date', NULL),
        IF(shipment_id IS NULL OR order_id IS NULL OR shipment_status IS NULL OR carrier IS NULL
            OR shipment_date IS NULL OR created_at IS NULL OR updated_at IS NULL, 'missing', NULL),
        IF(order_id IS NOT NULL AND NOT EXISTS (FROM order_headers p WHERE p.order_id = t.order_id),
            'orphan_order', NULL),
        IF(updated_at < created_at, 'reversed', NULL),
        IF(shipment_status IN ('PROCESSING', 'IN_TRANSIT') AND actual_delivery_date IS NOT NULL,
            'undelivered_with_date', NULL)) AS reasons
    FROM shipments t
)
SELECT * EXCLUDE (content, reasons),
    CASE WHEN reasons <> '' THEN 'quarantined'
        WHEN row_number() OVER versions = 1 THEN 'kept'
        WHEN content IS NOT DISTINCT FROM first_value(content) OVER versions THEN 'duplicate'
        ELSE 'superseded' END AS outcome,
    reasons
FROM checked
WINDOW versions AS (
    PARTITION BY shipment_id, reasons
    ORDER BY updated_at DESC, order_id DESC, shipment_status DESC, carrier DESC, shipment_date DESC,
        expected_delivery_date DESC, actual_delivery_date DESC, created_at DESC, batch_date DESC
)
