WITH totals AS (
    SELECT customer_id, customer_name, count(*) AS order_count,
        sum(total_amount)::DECIMAL(28, 2) AS revenue, max(order_date) AS last_order_date
    FROM sales JOIN current_customers USING (customer_id) GROUP BY ALL
)
FROM (
    SELECT 'orders' AS ranking,
        (row_number() OVER (ORDER BY order_count DESC, customer_id))::INT AS place, *
    FROM totals
    UNION ALL
    SELECT 'revenue', (row_number() OVER (ORDER BY revenue DESC, customer_id))::INT, * FROM totals
)
WHERE place <= 10
