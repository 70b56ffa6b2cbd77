-- The newest visible row is always taken, so the watermark is the newest change seen so far.
WITH dated AS (
    SELECT *,
        CASE WHEN batch_date <= DATE '2024-09-30' THEN 1 WHEN batch_date <= DATE '2024-10-31' THEN 2
            WHEN batch_date <= DATE '2024-11-30' THEN 3 ELSE 4 END AS first_run
    FROM order_headers
), runs AS (
    SELECT run_no::INT AS run_no,
        (SELECT max(updated_at) FROM dated WHERE first_run < run_no) AS watermark_before,
        (SELECT max(updated_at) FROM dated WHERE first_run <= run_no) AS watermark_after
    FROM generate_series(1, 4) AS numbers (run_no)
), seen AS (
    SELECT *, min(run_no) FILTER (taken) OVER (PARTITION BY order_id) AS first_taken
    FROM (
        SELECT *,
            (watermark_before IS NULL OR updated_at > watermark_before - INTERVAL 1 DAY) IS TRUE
                AS taken
        FROM runs LEFT JOIN dated ON first_run <= run_no
    )
)
SELECT run_no, watermark_before, watermark_after,
    count(first_run) FILTER (taken) AS taken_rows,
    count(*) FILTER (first_run = run_no AND NOT taken) AS missed_rows,
    count(DISTINCT order_id) FILTER (taken AND first_taken = run_no) AS new_orders,
    count(DISTINCT order_id) FILTER (taken AND first_taken < run_no) AS known_orders
FROM seen GROUP BY ALL
