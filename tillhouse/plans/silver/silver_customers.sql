WITH checked AS (
    SELECT *, struct_update(t, batch_date := 0) AS content, concat_ws(',',
        IF(NOT regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+'), 'bad_email', NULL),
        IF(NOT regexp_full_match(phone, '[0-9]{10,15}'), 'bad_phone', NULL),
        IF(customer_status NOT IN ('ACTIVE', 'INACTIVE'), 'bad_status', NULL),
        IF(customer_id IS NULL OR customer_name IS NULL OR email IS NULL OR signup_date IS NULL
            OR customer_status IS NULL OR created_at IS NULL OR updated_at IS NULL, 'missing', NULL),
        IF(updated_at < created_at, 'reversed', NULL)) AS reasons
    FROM customers t
)
SELECT * EXCLUDE (content, reasons),
    CASE WHEN reasons <> '' THEN 'quarantined'
        WHEN row_number() OVER versions = 1 THEN 'kept'
        WHEN content IS NOT DISTINCT FROM first_value(content) OVER versions THEN 'duplicate'
        ELSE 'superseded' END AS outcome,
    reasons
FROM checked
WINDOW versions AS (
    PARTITION BY customer_id, reasons
    ORDER BY updated_at DESC, customer_name DESC, email DESC, phone DESC, city DESC, state DESC,
        country DESC, signup_date DESC, customer_status DESC, created_at DESC, batch_date DESC
)
