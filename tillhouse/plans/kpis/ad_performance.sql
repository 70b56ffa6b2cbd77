WITH kept AS (
    FROM campaign_performance
    WHERE campaign_id IS NOT NULL AND campaign_date IS NOT NULL
        AND spend >= 0 AND conversions >= 0 AND clicks >= conversions AND impressions >= clicks
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, campaign_date
        ORDER BY batch_date DESC, campaign_name DESC, marketing_channel DESC, impressions DESC,
            clicks DESC, conversions DESC, spend DESC, attributed_revenue DESC
    ) = 1
), monthly AS (
    SELECT campaign_id, date_trunc('month', campaign_date)::DATE AS month_start,
        sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
        sum(conversions)::BIGINT AS conversions, sum(spend)::DECIMAL(28, 2) AS spend,
        coalesce(sum(attributed_revenue), 0)::DECIMAL(28, 2) AS attributed_revenue
    FROM kept GROUP BY 1, 2
)
SELECT *, clicks / nullif(impressions, 0) AS click_rate,
    conversions / nullif(clicks, 0) AS conversion_rate,
    spend::DOUBLE / nullif(conversions, 0) AS cost_per_conversion,
    attributed_revenue::DOUBLE / nullif(spend, 0) AS return_on_spend
FROM monthly
