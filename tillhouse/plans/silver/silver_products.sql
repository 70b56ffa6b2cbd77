WITH checked AS (
    SELECT *, struct_update(t, batch_date := 0) AS content, concat_ws(',',
        IF(discount_percentage < 0 OR discount_percentage > 100, 'bad_discount', NULL),
        IF(category IS NOT NULL AND subcategory IS NOT NULL AND NOT EXISTS (FROM product_catalog p WHERE
            p.category = t.category AND p.subcategory = t.subcategory), 'bad_pair', NULL),
        IF(product_status NOT IN ('ACTIVE', 'DISCONTINUED'), 'bad_status', NULL),
        IF(product_id IS NULL OR product_name IS NULL OR category IS NULL OR unit IS NULL
            OR unit_price IS NULL OR product_status IS NULL OR created_at IS NULL OR updated_at IS NULL,
            'missing', NULL),
        IF(unit_price < 0, 'negative_price', NULL),
        IF(updated_at < created_at, 'reversed', NULL)) AS reasons
    FROM products t
)
SELECT * EXCLUDE (content, reasons),
    CASE WHEN reasons <> '' THEN 'quarantined'
        WHEN row_number() OVER versions = 1 THEN 'kept'
        WHEN content IS NOT DISTINCT FROM first_value(content) OVER versions THEN 'duplicate'
        ELSE 'superseded' END AS outcome,
    reasons
FROM checked
WINDOW versions AS (
    PARTITION BY product_id, reasons
    ORDER BY updated_at DESC, product_name DESC, category DESC, subcategory DESC, brand DESC, unit DESC,
        unit_price DESC, discount_percentage DESC, product_status DESC, created_at DESC, batch_date DESC
)
