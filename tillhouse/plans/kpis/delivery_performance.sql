SELECT coalesce(carrier, 'UNKNOWN') AS carrier, date_trunc('month', shipment_date)::DATE AS month_start,
    count(*) AS shipment_count, count(*) FILTER (is_delivered AND NOT is_late) AS on_time,
    count(*) FILTER (is_late) AS late, count(*) FILTER (is_overdue) AS overdue,
    on_time / nullif(on_time + late, 0) AS on_time_rate,
    avg(actual_delivery_date - shipment_date) FILTER (is_delivered) AS average_days
FROM measurable_shipments GROUP BY 1, 2
