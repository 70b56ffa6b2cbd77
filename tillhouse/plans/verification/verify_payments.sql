WITH payment_counts AS (
    SELECT count(*) AS payment_rows,
        count(*) - count(DISTINCT [payment_id]) AS duplicate_payment_ids,
        count(*) - count(DISTINCT [order_id]) AS duplicate_order_ids,
        count(*) - count(COLUMNS(*)) AS "nulls:\0",
        count(*) - count(*) FILTER (
            payment_status IN ('COMPLETED', 'FAILED', 'REFUNDED', 'PENDING', 'CANCELLED')
        ) AS bad_status,
        count(*) - count(*) FILTER (payment_method IN ('UPI', 'NET_BANKING', 'CARD', 'COD'))
            AS bad_method,
        count(*) FILTER (payment_method = 'COD' AND payment_retried) AS cod_retried,
        count(*) FILTER (updated_at < created_at) AS reversed
    FROM payments
), pair_counts AS (
    SELECT count(*) - count(*) FILTER (payment_amount = total_amount) AS amount_mismatch,
        count(*) FILTER (
            order_status = 'CANCELLED' AND payment_method IS DISTINCT FROM 'COD'
            AND payment_status IS DISTINCT FROM 'REFUNDED'
        ) AS not_refunded,
        count(*) FILTER (
            order_status = 'CANCELLED' AND payment_method = 'COD'
            AND payment_status IS DISTINCT FROM 'CANCELLED'
        ) AS cod_not_cancelled,
        count(*) FILTER (payment_date < order_date) AS paid_before_order
    FROM payments JOIN order_headers USING (order_id)
)
FROM (
    UNPIVOT payment_counts ON COLUMNS(*) INTO NAME metric VALUE metric_value
    UNION ALL UNPIVOT pair_counts ON COLUMNS(*)
    UNION ALL SELECT 'order_rows', count(*) FROM order_headers
    UNION ALL SELECT 'unknown_orders', count(DISTINCT [order_id])
        FROM payments ANTI JOIN order_headers USING (order_id)
    UNION ALL SELECT 'unpaid_order_rows', count(*)
        FROM order_headers ANTI JOIN payments USING (order_id)
    UNION ALL SELECT 'method:' || payment_method, count(*) FROM payments GROUP BY 1
    UNION ALL SELECT 'status:' || payment_status, count(*) FROM payments GROUP BY 1
    UNION ALL SELECT 'retried:' || payment_retried, count(*) FROM payments GROUP BY 1
)
WHERE metric IS NOT NULL
