WITH versions AS (
    SELECT 1 AS version, * FROM order_items WHERE unit_price >= 0
    UNION ALL
    SELECT 2, * REPLACE (
        coalesce(try_cast(quantity * unit_price::DECIMAL(38, 2) AS DECIMAL(18, 2)), total_price) AS total_price)
    FROM order_items
    WHERE unit_price > 0 AND total_price IS NOT NULL
), kept AS (
    SELECT * EXCLUDE (batch_date)
    FROM versions
    WHERE order_item_id IS NOT NULL AND quantity > 0 AND total_price = quantity * unit_price::DECIMAL(38, 2)
      AND updated_at >= created_at
      AND order_id IN (SELECT order_id FROM order_headers) AND product_id IN (SELECT product_id FROM products)
    QUALIFY row_number() OVER (
        PARTITION BY version, order_id, product_id
        ORDER BY (updated_at, order_item_id, quantity, unit_price, total_price, created_at) DESC) = 1
)
SELECT order_id, product_id,
       CASE WHEN o.version IS NULL THEN 'added' WHEN n.version IS NULL THEN 'removed' ELSE 'replaced' END AS change_kind,
       o.order_item_id AS old_item_id, o.total_price AS old_total,
       n.order_item_id AS new_item_id, n.total_price AS new_total,
       coalesce(n.total_price, 0)::DECIMAL(27, 2) - coalesce(o.total_price, 0) AS total_change
FROM (FROM kept WHERE version = 1) AS o FULL JOIN (FROM kept WHERE version = 2) AS n USING (order_id, product_id)
WHERE (o.order_item_id, o.quantity, o.unit_price, o.total_price, o.created_at, o.updated_at)
    IS DISTINCT FROM (n.order_item_id, n.quantity, n.unit_price, n.total_price, n.created_at, n.updated_at)
