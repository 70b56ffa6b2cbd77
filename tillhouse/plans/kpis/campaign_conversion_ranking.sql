SELECT campaign_id, channel, count(DISTINCT customer_id) AS targeted,
    count(DISTINCT customer_id) FILTER (converted) AS converters,
    converters / nullif(targeted, 0) AS conversion_rate,
    IF(targeted > 0, dense_rank() OVER (ORDER BY conversion_rate DESC), NULL)::INT AS rate_rank
FROM current_campaigns LEFT JOIN current_touches USING (campaign_id)
GROUP BY 1, 2
