-- The terms of definitions.py in plain SQL. DuckDB sorts nulls last, so DESC ranks them lowest.
WITH current_customers AS (
    FROM customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated_at DESC, customer_name DESC, email DESC, phone DESC, city DESC, state DESC,
            country DESC, signup_date DESC, customer_status DESC, created_at DESC, batch_date DESC
    ) = 1
), current_products AS (
    FROM products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY updated_at DESC, product_name DESC, category DESC, subcategory DESC, brand DESC,
            unit DESC, unit_price DESC, discount_percentage DESC, product_status DESC,
            created_at DESC, batch_date DESC
    ) = 1
), current_orders AS (
    FROM order_headers WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC, customer_id DESC, order_date DESC, order_status DESC,
            total_amount DESC, created_at DESC, batch_date DESC
    ) = 1
), current_items AS (
    FROM order_items WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_item_id
        ORDER BY updated_at DESC, order_id DESC, product_id DESC, quantity DESC, unit_price DESC,
            total_price DESC, created_at DESC, batch_date DESC
    ) = 1
), current_payments AS (
    FROM payments WHERE payment_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY payment_id
        ORDER BY updated_at DESC, order_id DESC, payment_method DESC, payment_status DESC,
            payment_amount DESC, payment_date DESC, payment_retried DESC, created_at DESC,
            batch_date DESC
    ) = 1
), current_shipments AS (
    FROM shipments WHERE shipment_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY shipment_id
        ORDER BY updated_at DESC, order_id DESC, shipment_status DESC, carrier DESC,
            shipment_date DESC, expected_delivery_date DESC, actual_delivery_date DESC,
            created_at DESC, batch_date DESC
    ) = 1
), current_campaigns AS (
    FROM campaigns WHERE campaign_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id
        ORDER BY updated_at DESC, campaign_name DESC, channel DESC, start_date DESC, end_date DESC,
            budget DESC, campaign_status DESC, created_at DESC, batch_date DESC
    ) = 1
), current_touches AS (
    FROM campaign_customers WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY updated_at DESC, campaign_id DESC, customer_id DESC, targeted_date DESC,
            converted DESC, conversion_date DESC, created_at DESC, batch_date DESC
    ) = 1
), standing_orders AS (
    FROM current_orders
    WHERE order_date IS NOT NULL AND order_status IN ('PENDING', 'CONFIRMED', 'SHIPPED', 'DELIVERED')
), sales AS (
    FROM standing_orders WHERE total_amount > 0
), sound_lines AS (
    FROM current_items WHERE quantity > 0 AND total_price = quantity * unit_price::DECIMAL(28, 2)
), sold_lines AS (
    SELECT l.*, o.order_date FROM sound_lines l JOIN standing_orders o USING (order_id)
), attributed_sales AS (
    SELECT s.order_id, s.customer_id, s.order_date, s.total_amount,
        first(t.campaign_id ORDER BY t.targeted_date DESC, t.campaign_id) AS campaign_id,
        max(t.targeted_date) AS targeted_date,
        count(DISTINCT t.campaign_id) AS competing_campaigns
    FROM sales s
    LEFT JOIN (FROM current_touches SEMI JOIN campaigns USING (campaign_id)) t
        ON t.customer_id = s.customer_id AND s.order_date - t.targeted_date BETWEEN 0 AND 14
    GROUP BY ALL
), measurable_shipments AS (
    SELECT *,
        shipment_status = 'DELIVERED' AS is_delivered,
        is_delivered AND actual_delivery_date > expected_delivery_date AS is_late,
        NOT is_delivered AND expected_delivery_date < DATE '2025-01-01' AS is_overdue
    FROM current_shipments
    WHERE expected_delivery_date >= shipment_date
        AND (shipment_status IN ('PROCESSING', 'IN_TRANSIT')
            OR shipment_status = 'DELIVERED' AND actual_delivery_date >= shipment_date)
), file_lines AS (
    SELECT file_id, dataset, file_name, batch_date, line_no::INT AS line_no,
        regexp_replace(line, '\r$', '') AS raw_line,
        dataset NOT IN ('payments', 'marketing') AND line_no = 1 AS is_header
    FROM (
        SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT * EXCLUDE (content),
                string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS lines
            FROM source_files
        )
    )
)
