WITH lines AS (
    SELECT coalesce(upper(trim(category, ' ')), 'UNKNOWN') AS category,
        coalesce(upper(trim(subcategory, ' ')), 'UNKNOWN') AS subcategory,
        order_id, quantity, total_price
    FROM sold_lines LEFT JOIN current_products USING (product_id)
)
SELECT scope, category, subcategory, sum(total_price)::DECIMAL(28, 2) AS revenue,
    sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS order_count,
    revenue::DOUBLE / (SELECT nullif(sum(total_price), 0) FROM lines) AS revenue_share
FROM (
    SELECT 'subcategory' AS scope, * FROM lines
    UNION ALL SELECT 'category', * REPLACE ('ALL' AS subcategory) FROM lines
    UNION ALL SELECT 'overall', * REPLACE ('ALL' AS category, 'ALL' AS subcategory) FROM lines
)
GROUP BY 1, 2, 3
