WITH parcels AS (
    SELECT shipment_id, coalesce(carrier, 'UNKNOWN') AS carrier, date_trunc('month', shipment_date)::DATE AS month_start
    FROM current_shipments
    WHERE shipment_date IS NOT NULL
), scans AS (
    SELECT *
    FROM (
        SELECT * FROM delivery_events
        QUALIFY row_number() OVER (
            PARTITION BY event_id
            ORDER BY batch_date DESC, shipment_id DESC NULLS LAST, event_status DESC NULLS LAST,
                     failure_reason DESC NULLS LAST, event_time DESC NULLS LAST) = 1
    ) JOIN parcels USING (shipment_id)
    WHERE event_time IS NOT NULL AND event_status IN ('DELIVERED', 'FAILED', 'RETURNED')
), results AS (
    SELECT shipment_id, last(event_status ORDER BY event_time, event_id) AS result,
           count(*) FILTER (event_status = 'FAILED') AS attempts
    FROM scans
    GROUP BY shipment_id
), reasons AS (
    SELECT carrier, month_start, failure_reason
    FROM scans
    WHERE event_status = 'FAILED' AND failure_reason <> ''
    GROUP BY carrier, month_start, failure_reason
    QUALIFY row_number() OVER (PARTITION BY carrier, month_start ORDER BY count(*) DESC, failure_reason) = 1
)
SELECT carrier, month_start, count(*) AS shipment_count,
       count(*) FILTER (result = 'DELIVERED') AS delivered,
       count(*) FILTER (result = 'FAILED') AS failed,
       count(*) FILTER (result = 'RETURNED') AS returned,
       coalesce(sum(attempts), 0)::BIGINT AS failed_attempts,
       count(*) FILTER (result = 'DELIVERED' AND attempts > 0) AS recovered,
       (failed + returned) / nullif(count(result), 0) AS failure_rate,
       any_value(failure_reason) AS top_reason
FROM parcels LEFT JOIN results USING (shipment_id) LEFT JOIN reasons USING (carrier, month_start)
GROUP BY carrier, month_start
