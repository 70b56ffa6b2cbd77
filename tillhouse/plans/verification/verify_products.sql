FROM (
    UNPIVOT (
        SELECT count(*) AS "rows",
            count(*) - count(DISTINCT [product_id]) AS duplicate_ids,
            count(*) - count(COLUMNS(*)) AS "nulls:\0",
            count(*) FILTER (unit_price <= 0) AS nonpositive_price,
            count(*) FILTER (discount_percentage < 0 OR discount_percentage > 100) AS bad_discount,
            count(*) FILTER (updated_at < created_at) AS reversed,
            count(*) - count(*) FILTER (product_status IN ('ACTIVE', 'DISCONTINUED')) AS bad_status,
            (SELECT count(*) FROM products ANTI JOIN product_catalog USING (category, subcategory))
                AS bad_pair
        FROM products
    ) ON COLUMNS(*) INTO NAME metric VALUE metric_value
    UNION ALL SELECT 'status:' || product_status, count(*) FROM products GROUP BY 1
    UNION ALL SELECT 'category:' || category, count(*) FROM products GROUP BY 1
)
WHERE metric IS NOT NULL
