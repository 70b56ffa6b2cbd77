SELECT i.created_at::DATE AS sales_date, coalesce(category, 'UNKNOWN') AS category,
    count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(total_price)::DECIMAL(28, 2) AS booked
FROM (
    SELECT DISTINCT * EXCLUDE (batch_date) FROM order_items
    WHERE order_item_id IS NOT NULL AND updated_at = created_at AND quantity > 0
        AND total_price = quantity * unit_price::DECIMAL(28, 2)
) i
LEFT JOIN current_products USING (product_id)
GROUP BY 1, 2
