SELECT coalesce(state, 'UNKNOWN') AS state, count(*) AS shipment_count,
    count(*) FILTER (is_late) AS late, count(*) FILTER (is_overdue) AS overdue,
    (late + overdue) / shipment_count AS delay_rate,
    avg(actual_delivery_date - expected_delivery_date) FILTER (is_late) AS average_days_late,
    (rank() OVER (ORDER BY delay_rate DESC))::INT AS delay_rank
FROM measurable_shipments
LEFT JOIN current_orders USING (order_id) LEFT JOIN current_customers USING (customer_id)
GROUP BY 1
