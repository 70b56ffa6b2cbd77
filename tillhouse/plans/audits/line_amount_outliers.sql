WITH lines AS (
    SELECT order_item_id, coalesce(category, 'UNKNOWN') AS category, total_price
    FROM current_items LEFT JOIN current_products USING (product_id)
    WHERE total_price IS NOT NULL
), quartiles AS (
    SELECT category,
        list(total_price ORDER BY total_price)[ceil(count(*) / 4)::BIGINT] AS q1,
        list(total_price ORDER BY total_price)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM lines GROUP BY 1
)
SELECT *,
    CASE WHEN total_price < q1 - 1.5 * (q3::DECIMAL(28, 2) - q1) THEN 'low'
        WHEN total_price > q3 + 1.5 * (q3::DECIMAL(28, 2) - q1) THEN 'high' END AS side
FROM lines JOIN quartiles USING (category)
WHERE side IS NOT NULL
