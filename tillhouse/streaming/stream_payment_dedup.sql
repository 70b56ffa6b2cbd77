SELECT DISTINCT * EXCLUDE (batch_date)
FROM payments WHERE payment_id IS NOT NULL AND updated_at IS NOT NULL
