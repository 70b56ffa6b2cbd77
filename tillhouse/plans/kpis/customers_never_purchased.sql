SELECT customer_id, signup_date, customer_status,
    (SELECT count(*) FROM current_orders o
        WHERE o.customer_id = c.customer_id AND order_status = 'CANCELLED') AS cancelled_orders,
    (SELECT count(DISTINCT campaign_id) FROM current_touches t
        WHERE t.customer_id = c.customer_id) AS campaign_count
FROM current_customers c ANTI JOIN sales USING (customer_id)
