WITH numbered AS (
    SELECT *,
        (order_id, payment_method, payment_status, payment_amount, payment_date, payment_retried,
            created_at, updated_at) AS content,
        row_number() OVER (
            PARTITION BY payment_id
            ORDER BY batch_date, updated_at NULLS FIRST, order_id NULLS FIRST,
                payment_method NULLS FIRST, payment_status NULLS FIRST, payment_amount NULLS FIRST,
                payment_date NULLS FIRST, payment_retried NULLS FIRST, created_at NULLS FIRST
        ) AS arrival
    FROM payments
)
SELECT * EXCLUDE (content, arrival),
    CASE
        WHEN payment_id IS NULL THEN 'no_key'
        WHEN min(arrival) OVER (PARTITION BY payment_id, content, batch_date) < arrival
            THEN 'true_duplicate'
        WHEN min(arrival) OVER (PARTITION BY payment_id, content) < arrival THEN 'source_retry'
        WHEN min(arrival) OVER (PARTITION BY payment_id, updated_at) < arrival THEN 'conflict'
        WHEN max(updated_at) OVER (PARTITION BY payment_id ORDER BY arrival)
            IS DISTINCT FROM updated_at THEN 'late_arrival'
        WHEN arrival > 1 THEN 'update'
        WHEN order_id IS NOT NULL AND payment_method IS NOT NULL AND payment_amount IS NOT NULL
            AND min(payment_id) OVER (PARTITION BY arrival, order_id, payment_method, payment_amount)
                < payment_id THEN 'repeat_transaction'
        ELSE 'original'
    END AS duplicate_class
FROM numbered
