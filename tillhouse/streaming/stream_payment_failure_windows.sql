SELECT payment_method, updated_at::DATE - days_back AS window_start, count(*) AS attempts,
    count(*) FILTER (payment_status = 'FAILED') AS failures, failures / attempts AS failure_rate
FROM (
    SELECT DISTINCT payment_id, payment_method, payment_status, updated_at,
        unnest([0, 1, 2]) AS days_back
    FROM payments
    WHERE payment_id IS NOT NULL AND updated_at IS NOT NULL
        AND payment_method IN ('UPI', 'NET_BANKING', 'CARD') AND payment_status IN ('COMPLETED', 'FAILED')
)
GROUP BY 1, 2
