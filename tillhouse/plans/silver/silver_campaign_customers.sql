WITH checked AS (
    SELECT *, struct_update(t, batch_date := 0) AS content, concat_ws(',',
        IF(converted AND conversion_date < targeted_date, 'converted_before_target', NULL),
        IF(converted AND conversion_date IS NULL, 'converted_without_date', NULL),
        IF(id IS NULL OR campaign_id IS NULL OR customer_id IS NULL OR targeted_date IS NULL
            OR converted IS NULL OR created_at IS NULL OR updated_at IS NULL, 'missing', NULL),
        IF(campaign_id IS NOT NULL AND NOT EXISTS (FROM campaigns p WHERE p.campaign_id =
            t.campaign_id), 'orphan_campaign', NULL),
        IF(customer_id IS NOT NULL AND NOT EXISTS (FROM customers p WHERE p.customer_id =
            t.customer_id), 'orphan_customer', NULL),
        IF(updated_at < created_at, 'reversed', NULL),
        IF(NOT converted AND conversion_date IS NOT NULL, 'unconverted_with_date', NULL)) AS reasons
    FROM campaign_customers t
)
SELECT * EXCLUDE (content, reasons),
    CASE WHEN reasons <> '' THEN 'quarantined'
        WHEN row_number() OVER versions = 1 THEN 'kept'
        WHEN content IS NOT DISTINCT FROM first_value(content) OVER versions THEN 'duplicate'
        ELSE 'superseded' END AS outcome,
    reasons
FROM checked
WINDOW versions AS (
    PARTITION BY campaign_id, customer_id, reasons
    ORDER BY updated_at DESC, id DESC, targeted_date DESC, converted DESC, conversion_date DESC,
        created_at DESC, batch_date DESC
)
