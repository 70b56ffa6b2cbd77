WITH checked AS (
    SELECT *, struct_update(t, batch_date := 0) AS content, concat_ws(',',
        IF(clicks > impressions, 'clicks_over_impressions', NULL),
        IF(conversions > clicks, 'conversions_over_clicks', NULL),
        IF(campaign_id IS NULL OR campaign_name IS NULL OR marketing_channel IS NULL
            OR campaign_date IS NULL OR impressions IS NULL OR clicks IS NULL OR conversions IS NULL
            OR spend IS NULL, 'missing', NULL),
        IF(impressions < 0 OR clicks < 0 OR conversions < 0 OR spend < 0, 'negative', NULL)) AS reasons
    FROM campaign_performance t
)
SELECT * EXCLUDE (content, reasons),
    CASE WHEN reasons <> '' THEN 'quarantined'
        WHEN row_number() OVER versions = 1 THEN 'kept'
        WHEN content IS NOT DISTINCT FROM first_value(content) OVER versions THEN 'duplicate'
        ELSE 'superseded' END AS outcome,
    reasons
FROM checked
WINDOW versions AS (
    PARTITION BY campaign_id, campaign_date, reasons
    ORDER BY batch_date DESC, campaign_name DESC, marketing_channel DESC, impressions DESC, clicks DESC,
        conversions DESC, spend DESC, attributed_revenue DESC
)
