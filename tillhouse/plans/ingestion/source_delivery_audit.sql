WITH counted AS (
    SELECT *,
        (SELECT count(*) FROM file_lines l
            WHERE l.file_id = f.file_id AND NOT is_header AND raw_line <> '') AS data_lines,
        first(file_id) OVER (PARTITION BY dataset, content ORDER BY batch_date, file_id) AS original
    FROM source_files f
), days AS (
    SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS batch_date
    FROM source_files
)
SELECT dataset, batch_date, file_id, data_lines,
    CASE WHEN content IS NULL OR contains(content, chr(65533)) THEN 'corrupt'
        WHEN data_lines = 0 THEN 'empty'
        WHEN original <> file_id THEN 'duplicate'
        WHEN data_lines < declared_records THEN 'partial'
        ELSE 'ok' END AS verdict,
    IF(verdict = 'duplicate', original, NULL) AS duplicate_of
FROM counted
UNION ALL
SELECT dataset, batch_date, NULL, 0, 'missing', NULL
FROM (FROM (SELECT DISTINCT dataset FROM source_files), days)
ANTI JOIN source_files USING (dataset, batch_date)
