SELECT order_id, total_amount AS header_total, items_total, payments_total,
    concat_ws(',',
        IF(has_header AND items_total IS NOT NULL AND total_amount IS DISTINCT FROM items_total,
            'items_differ', NULL),
        IF(has_header, NULL, 'no_header'),
        IF(items_total IS NULL, 'no_items', NULL),
        IF(payments_total IS NULL, 'no_payment', NULL),
        IF(has_header AND payments_total IS NOT NULL AND total_amount IS DISTINCT FROM payments_total,
            'payments_differ', NULL)) AS findings
FROM (SELECT order_id, total_amount, true AS has_header FROM current_orders)
FULL JOIN (
    SELECT order_id, coalesce(sum(total_price), 0)::DECIMAL(28, 2) AS items_total
    FROM current_items GROUP BY 1
) USING (order_id)
FULL JOIN (
    SELECT order_id, coalesce(sum(payment_amount), 0)::DECIMAL(28, 2) AS payments_total
    FROM current_payments GROUP BY 1
) USING (order_id)
WHERE order_id IS NOT NULL AND findings <> ''
