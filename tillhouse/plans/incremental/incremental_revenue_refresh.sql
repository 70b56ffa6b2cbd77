SELECT order_date, count(*) AS order_count, sum(total_amount)::DECIMAL(28, 2) AS revenue
FROM sales GROUP BY 1
