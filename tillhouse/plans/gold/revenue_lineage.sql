SELECT date_trunc('month', order_date)::DATE AS month_start, batch_date, disposition,
    count(*) AS row_count, coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS amount
FROM (
    SELECT *,
        CASE WHEN order_id IN (SELECT order_id FROM sales) THEN 'counted'
            WHEN order_status = 'CANCELLED' THEN 'cancelled' ELSE 'invalid' END AS disposition
    FROM current_orders
    UNION ALL
    SELECT *, IF(order_id IS NULL, 'no_id', 'replaced')
    FROM (FROM order_headers EXCEPT ALL FROM current_orders)
)
GROUP BY ALL
