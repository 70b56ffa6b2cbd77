WITH campaign_counts AS (
    SELECT count(*) AS campaign_rows,
        count(*) - count(DISTINCT [campaign_id]) AS duplicate_campaign_ids,
        count(*) - count(COLUMNS(*)) AS "nulls:campaigns.\0",
        count(*) FILTER (budget <= 0) AS nonpositive_budget,
        count(*) FILTER (end_date < start_date) AS end_before_start,
        count(*) FILTER (updated_at < created_at) AS reversed_campaigns
    FROM campaigns
), touch_counts AS (
    SELECT count(*) AS touch_rows,
        count(*) - count(DISTINCT [id]) AS duplicate_touch_ids,
        count(*) - count(DISTINCT [campaign_id, customer_id]) AS duplicate_pairs,
        count(*) - count(COLUMNS(*)) AS "nulls:campaign_customers.\0",
        count(*) FILTER (converted) AS converted_rows,
        count(*) FILTER (converted AND conversion_date IS NULL) AS converted_without_date,
        count(conversion_date) FILTER (NOT converted) AS unconverted_with_date,
        count(*) FILTER (converted AND conversion_date < targeted_date) AS converted_before_target,
        count(*) FILTER (updated_at < created_at) AS reversed_touches
    FROM campaign_customers
)
FROM (
    UNPIVOT campaign_counts ON COLUMNS(*) INTO NAME metric VALUE metric_value
    UNION ALL UNPIVOT touch_counts ON COLUMNS(*)
    UNION ALL SELECT 'bad_channel', count(*) FROM campaigns
        ANTI JOIN accepted_values ON field_name = 'channel' AND accepted_value = channel
    UNION ALL SELECT 'bad_status', count(*) FROM campaigns
        ANTI JOIN accepted_values ON field_name = 'campaign_status' AND accepted_value = campaign_status
    UNION ALL SELECT 'unknown_campaigns', count(DISTINCT [campaign_id])
        FROM campaign_customers ANTI JOIN campaigns USING (campaign_id)
    UNION ALL SELECT 'unknown_customers', count(DISTINCT [customer_id])
        FROM campaign_customers ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'outside_window', count(*)
        FROM campaign_customers JOIN campaigns USING (campaign_id)
        WHERE targeted_date < start_date OR targeted_date > end_date
    UNION ALL SELECT 'channel:' || channel, count(*) FROM campaigns GROUP BY 1
    UNION ALL SELECT 'status:' || campaign_status, count(*) FROM campaigns GROUP BY 1
    UNION ALL (
        SELECT 'top:' || campaign_id, count(*) FILTER (converted) FROM campaign_customers
        WHERE campaign_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
    )
)
WHERE metric IS NOT NULL
