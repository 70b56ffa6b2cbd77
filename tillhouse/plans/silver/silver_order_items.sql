WITH checked AS (
    SELECT *, struct_update(t, batch_date := 0) AS content, concat_ws(',',
        IF(total_price <> quantity * unit_price::DECIMAL(28, 2), 'line_mismatch', NULL),
        IF(order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL
            OR unit_price IS NULL OR total_price IS NULL OR created_at IS NULL OR updated_at IS NULL,
            'missing', NULL),
        IF(unit_price < 0, 'negative_price', NULL),
        IF(quantity <= 0, 'nonpositive_quantity', NULL),
        IF(order_id IS NOT NULL AND NOT EXISTS (FROM order_headers p WHERE p.order_id = t.order_id),
            'orphan_order', NULL),
        IF(product_id IS NOT NULL AND NOT EXISTS (FROM products p WHERE p.product_id = t.product_id),
            'orphan_product', NULL),
        IF(updated_at < created_at, 'reversed', NULL)) AS reasons
    FROM order_items t
)
SELECT * EXCLUDE (content, reasons),
    CASE WHEN reasons <> '' THEN 'quarantined'
        WHEN row_number() OVER versions = 1 THEN 'kept'
        WHEN content IS NOT DISTINCT FROM first_value(content) OVER versions THEN 'duplicate'
        ELSE 'superseded' END AS outcome,
    reasons
FROM checked
WINDOW versions AS (
    PARTITION BY order_id, product_id, reasons
    ORDER BY updated_at DESC, order_item_id DESC, quantity DESC, unit_price DESC, total_price DESC,
        created_at DESC, batch_date DESC
)
