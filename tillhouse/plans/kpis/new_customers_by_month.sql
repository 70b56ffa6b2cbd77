WITH milestones AS (
    SELECT date_trunc('month', signup_date)::DATE AS month_start, 'signup' AS kind FROM current_customers
    UNION ALL
    SELECT date_trunc('month', min(order_date))::DATE, 'purchase'
    FROM sales SEMI JOIN customers USING (customer_id) GROUP BY customer_id
), months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM milestones
)
SELECT month_start, count(*) FILTER (kind = 'signup') AS signups,
    count(*) FILTER (kind = 'purchase') AS first_buyers,
    (sum(signups) OVER (ORDER BY month_start))::BIGINT AS total_signups
FROM months LEFT JOIN milestones USING (month_start)
GROUP BY 1
