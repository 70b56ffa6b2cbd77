WITH yearly AS (
    SELECT product_id, year(order_date)::INT AS sales_year,
        sum(IF(quarter(order_date) = 1, total_price, 0))::DECIMAL(28, 2) AS q1_revenue,
        sum(IF(quarter(order_date) = 2, total_price, 0))::DECIMAL(28, 2) AS q2_revenue,
        sum(IF(quarter(order_date) = 3, total_price, 0))::DECIMAL(28, 2) AS q3_revenue,
        sum(IF(quarter(order_date) = 4, total_price, 0))::DECIMAL(28, 2) AS q4_revenue,
        greatest(q1_revenue, q2_revenue, q3_revenue, q4_revenue) AS best,
        sum(total_price) AS total
    FROM sold_lines WHERE product_id IS NOT NULL GROUP BY 1, 2
)
SELECT * EXCLUDE (best, total),
    CASE best WHEN q1_revenue THEN 1 WHEN q2_revenue THEN 2 WHEN q3_revenue THEN 3 ELSE 4 END
        AS best_quarter,
    best::DOUBLE / nullif(total, 0) AS best_share
FROM yearly
