WITH campaign_days AS (
    SELECT campaign_id, coalesce(channel, 'UNKNOWN') AS channel,
        budget::DOUBLE / (end_date - start_date + 1) AS daily_spend,
        unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
    FROM current_campaigns WHERE budget > 0 AND start_date <= end_date
)
SELECT channel, date_trunc('month', day)::DATE AS month_start,
    count(DISTINCT campaign_id) AS campaign_count, sum(daily_spend) AS spend,
    coalesce(sum(touches), 0)::BIGINT AS touch_count, spend / nullif(touch_count, 0) AS cost_per_touch
FROM campaign_days
LEFT JOIN (
    SELECT campaign_id, targeted_date AS day, count(*) AS touches FROM current_touches GROUP BY ALL
) USING (campaign_id, day)
GROUP BY 1, 2
