WITH checked AS (
    SELECT *, struct_update(t, batch_date := 0) AS content, concat_ws(',',
        IF(order_status NOT IN ('PENDING', 'CONFIRMED', 'SHIPPED', 'DELIVERED', 'CANCELLED'),
            'bad_status', NULL),
        IF(order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR order_status IS NULL
            OR total_amount IS NULL OR created_at IS NULL OR updated_at IS NULL, 'missing', NULL),
        IF(total_amount <= 0, 'nonpositive_total', NULL),
        IF(customer_id IS NOT NULL AND NOT EXISTS (FROM customers p WHERE p.customer_id =
            t.customer_id), 'orphan_customer', NULL),
        IF(updated_at < created_at, 'reversed', NULL)) AS reasons
    FROM order_headers t
)
SELECT * EXCLUDE (content, reasons),
    CASE WHEN reasons <> '' THEN 'quarantined'
        WHEN row_number() OVER versions = 1 THEN 'kept'
        WHEN content IS NOT DISTINCT FROM first_value(content) OVER versions THEN 'duplicate'
        ELSE 'superseded' END AS outcome,
    reasons
FROM checked
WINDOW versions AS (
    PARTITION BY order_id, reasons
    ORDER BY updated_at DESC, customer_id DESC, order_date DESC, order_status DESC, total_amount DESC,
        created_at DESC, batch_date DESC
)
