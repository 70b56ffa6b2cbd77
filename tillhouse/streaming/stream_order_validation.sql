SELECT * EXCLUDE (reasons), IF(reasons = '', 'accepted', 'quarantined') AS outcome, reasons
FROM (
    SELECT *, concat_ws(',',
        IF(order_status NOT IN ('PENDING', 'CONFIRMED', 'SHIPPED', 'DELIVERED', 'CANCELLED'),
            'bad_status', NULL),
        IF(order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR order_status IS NULL
            OR total_amount IS NULL OR created_at IS NULL OR updated_at IS NULL, 'missing', NULL),
        IF(total_amount <= 0, 'nonpositive_total', NULL),
        IF(customer_id IS NOT NULL AND NOT EXISTS (FROM customers p WHERE p.customer_id = t.customer_id),
            'orphan_customer', NULL),
        IF(updated_at < created_at, 'reversed', NULL)) AS reasons
    FROM order_headers t
)
