SELECT product_id, category, product_status, unit_price,
    min(c.min_price) AS min_price, max(c.max_price) AS max_price,
    CASE WHEN unit_price < min(c.min_price) THEN 'low' WHEN unit_price > max(c.max_price) THEN 'high' END
        AS side
FROM current_products JOIN product_catalog c USING (category)
GROUP BY 1, 2, 3, 4
HAVING side IS NOT NULL
