WITH funded AS (
    SELECT campaign_id, coalesce(channel, 'UNKNOWN') AS channel, budget, count(order_id) AS won,
        coalesce(sum(total_amount), 0) AS earned
    FROM current_campaigns LEFT JOIN attributed_sales USING (campaign_id)
    WHERE budget > 0 GROUP BY ALL
)
SELECT scope, IF(scope = 'campaign', campaign_id, channel) AS name,
    sum(budget)::DECIMAL(28, 2) AS budget, sum(won)::BIGINT AS order_count,
    sum(earned)::DECIMAL(28, 2) AS revenue, (sum(earned) - sum(budget))::DOUBLE / sum(budget) AS roi
FROM (SELECT *, unnest(['campaign', 'channel']) AS scope FROM funded)
GROUP BY 1, 2
