WITH checked AS (
    SELECT *, struct_update(t, batch_date := 0) AS content, concat_ws(',',
        IF((SELECT bool_and(p.total_amount <> t.payment_amount) FROM order_headers p WHERE p.order_id =
            t.order_id), 'amount_mismatch', NULL),
        IF(payment_method NOT IN ('UPI', 'NET_BANKING', 'CARD', 'COD'), 'bad_method', NULL),
        IF(payment_status NOT IN ('COMPLETED', 'FAILED', 'REFUNDED', 'PENDING', 'CANCELLED'),
            'bad_status', NULL),
        IF(payment_method = 'COD' AND payment_retried, 'cod_retried', NULL),
        IF(payment_id IS NULL OR order_id IS NULL OR payment_method IS NULL OR payment_status IS NULL
            OR payment_amount IS NULL OR payment_date IS NULL OR payment_retried IS NULL
            OR created_at IS NULL OR updated_at IS NULL, 'missing', NULL),
        IF(payment_amount < 0, 'negative_amount', NULL),
        IF(order_id IS NOT NULL AND NOT EXISTS (FROM order_headers p WHERE p.order_id = t.order_id),
            'orphan_order', NULL),
        IF(updated_at < created_at, 'reversed', NULL)) AS reasons
    FROM payments t
)
SELECT * EXCLUDE (content, reasons),
    CASE WHEN reasons <> '' THEN 'quarantined'
        WHEN row_number() OVER versions = 1 THEN 'kept'
        WHEN content IS NOT DISTINCT FROM first_value(content) OVER versions THEN 'duplicate'
        ELSE 'superseded' END AS outcome,
    reasons
FROM checked
WINDOW versions AS (
    PARTITION BY payment_id, reasons
    ORDER BY updated_at DESC, order_id DESC, payment_method DESC, payment_status DESC,
        payment_amount DESC, payment_date DESC, payment_retried DESC, created_at DESC, batch_date DESC
)
