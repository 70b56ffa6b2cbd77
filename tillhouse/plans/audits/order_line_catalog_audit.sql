WITH versioned AS (
    SELECT order_item_id, i.product_id, i.unit_price, p.unit_price AS list_price,
        p.product_id IS NULL AS no_version, product_status, subcategory
    FROM current_items i
    LEFT JOIN products p ON p.product_id = i.product_id AND p.updated_at <= i.created_at
    QUALIFY row_number() OVER (
        PARTITION BY order_item_id
        ORDER BY p.updated_at DESC, product_name DESC, category DESC, subcategory DESC, brand DESC,
            unit DESC, p.unit_price DESC, discount_percentage DESC, product_status DESC
    ) = 1
)
SELECT order_item_id, product_id, unit_price, list_price,
    concat_ws(',',
        IF(product_status = 'DISCONTINUED', 'discontinued', NULL),
        IF(no_version, 'no_version', NULL),
        IF(list_price < min_price OR list_price > max_price, 'outside_range', NULL),
        IF(unit_price <> list_price, 'price_differs', NULL)) AS findings
FROM versioned LEFT JOIN product_catalog USING (subcategory)
WHERE findings <> ''
