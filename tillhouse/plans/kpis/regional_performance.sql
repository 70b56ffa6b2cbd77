SELECT coalesce(state, 'UNKNOWN') AS state,
    count(DISTINCT c.customer_id) AS customer_count,
    count(DISTINCT c.customer_id) FILTER (order_id IS NOT NULL) AS buyer_count,
    count(order_id) AS order_count,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue,
    buyer_count / nullif(customer_count, 0) AS buyer_share,
    (rank() OVER (ORDER BY revenue DESC))::INT AS revenue_rank,
    (rank() OVER (ORDER BY order_count DESC))::INT AS activity_rank
FROM current_customers c FULL JOIN sales s ON s.customer_id = c.customer_id
GROUP BY 1
