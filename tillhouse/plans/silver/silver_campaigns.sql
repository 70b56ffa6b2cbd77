WITH checked AS (
    SELECT *, struct_update(t, batch_date := 0) AS content, concat_ws(',',
        IF(channel NOT IN ('EMAIL', 'SMS', 'SOCIAL_MEDIA', 'PUSH_NOTIFICATION'), 'bad_channel', NULL),
        IF(campaign_status NOT IN ('ACTIVE', 'COMPLETED', 'PAUSED'), 'bad_status', NULL),
        IF(end_date < start_date, 'end_before_start', NULL),
        IF(campaign_id IS NULL OR campaign_name IS NULL OR channel IS NULL OR start_date IS NULL
            OR end_date IS NULL OR budget IS NULL OR campaign_status IS NULL OR created_at IS NULL
            OR updated_at IS NULL, 'missing', NULL),
        IF(budget <= 0, 'nonpositive_budget', NULL),
        IF(updated_at < created_at, 'reversed', NULL)) AS reasons
    FROM campaigns t
)
SELECT * EXCLUDE (content, reasons),
    CASE WHEN reasons <> '' THEN 'quarantined'
        WHEN row_number() OVER versions = 1 THEN 'kept'
        WHEN content IS NOT DISTINCT FROM first_value(content) OVER versions THEN 'duplicate'
        ELSE 'superseded' END AS outcome,
    reasons
FROM checked
WINDOW versions AS (
    PARTITION BY campaign_id, reasons
    ORDER BY updated_at DESC, campaign_name DESC, channel DESC, start_date DESC, end_date DESC,
        budget DESC, campaign_status DESC, created_at DESC, batch_date DESC
)
