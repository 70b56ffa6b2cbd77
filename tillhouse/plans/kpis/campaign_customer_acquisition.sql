SELECT campaign_id, count(order_id) AS acquired,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS first_order_revenue,
    IF(budget > 0 AND acquired > 0, budget::DOUBLE / acquired, NULL) AS cost_per_customer
FROM current_campaigns
LEFT JOIN (
    FROM attributed_sales
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1
) USING (campaign_id)
GROUP BY campaign_id, budget
