-- A quantity of zero or less also breaks the line total, so that check flags both faults.
WITH hits AS (
    SELECT md5('invalid_product_id|' || order_item_id)[:8] < '028f5c28' AS product_hit,
        md5('invalid_order_id|' || order_item_id)[:8] < '0147ae14' AS order_hit,
        md5('zero_negative_quantity|' || order_item_id)[:8] < '028f5c28' AS quantity_hit,
        md5('incorrect_total_price|' || order_item_id)[:8] < '028f5c28' AS total_hit
    FROM sound_lines SEMI JOIN order_headers USING (order_id) SEMI JOIN products USING (product_id)
    WHERE unit_price > 0
), counts (fault, injected, flagged) AS (
    SELECT 'invalid_product_id', count(*), count(*) FROM hits WHERE product_hit
    UNION ALL SELECT 'invalid_order_id', count(*), count(*) FROM hits WHERE order_hit
    UNION ALL SELECT 'zero_negative_quantity', count(*), count(*) FROM hits WHERE quantity_hit
    UNION ALL SELECT 'incorrect_total_price', count(*) FILTER (total_hit), count(*)
        FROM hits WHERE total_hit OR quantity_hit
)
SELECT *, injected AS true_positives,
    injected / nullif(flagged, 0) AS check_precision,
    injected / nullif(injected, 0) AS check_recall
FROM counts
