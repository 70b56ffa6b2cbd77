WITH totals AS (
    SELECT product_id, product_name, sum(total_price)::DECIMAL(28, 2) AS revenue,
        sum(quantity)::BIGINT AS units
    FROM sold_lines JOIN current_products USING (product_id) GROUP BY ALL
)
FROM (
    SELECT 'revenue' AS ranking, (row_number() OVER (ORDER BY revenue DESC, product_id))::INT AS place, *
    FROM totals
    UNION ALL SELECT 'units', (row_number() OVER (ORDER BY units DESC, product_id))::INT, * FROM totals
)
WHERE place <= 10
