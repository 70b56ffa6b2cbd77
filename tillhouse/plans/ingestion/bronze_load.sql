SELECT l.file_id, l.line_no, l.dataset, l.file_name, l.batch_date,
    IF(l.batch_date <= DATE '2025-01-07', 'load-000001', 'load-000002') AS batch_id,
    h.raw_line AS header_line, l.raw_line
FROM file_lines l LEFT JOIN file_lines h ON h.file_id = l.file_id AND h.is_header
WHERE NOT l.is_header AND l.raw_line <> ''
