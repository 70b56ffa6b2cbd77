SELECT o.order_id, order_date, payment_id, payment_date, (payment_date - order_date)::INT AS days_to_pay
FROM (SELECT DISTINCT order_id, order_date FROM order_headers) o
LEFT JOIN (SELECT DISTINCT payment_id, order_id, payment_date FROM payments) p
    ON p.order_id = o.order_id AND payment_id IS NOT NULL AND payment_date - order_date BETWEEN 0 AND 3
WHERE o.order_id IS NOT NULL AND order_date IS NOT NULL
