FROM (
    UNPIVOT (
        SELECT count(*) AS "rows",
            count(*) - count(DISTINCT [customer_id]) AS duplicate_ids,
            count(*) - (SELECT count(*) FROM customers WHERE COLUMNS(*) IS NOT NULL) AS rows_with_null,
            count(*) FILTER (updated_at < created_at) AS reversed,
            count(*) FILTER (country IS DISTINCT FROM 'India') AS foreign_country
        FROM customers
    ) ON COLUMNS(*) INTO NAME metric VALUE metric_value
    UNION ALL SELECT 'status:' || customer_status, count(*) FROM customers GROUP BY 1
)
WHERE metric IS NOT NULL
