-- uses: upload_lines
WITH stored AS (
    SELECT request_id, data_type || '/' || strftime(received_at, '%Y_%m_%d') AS folder,
        CASE WHEN lines[5] <> '' THEN len(regexp_extract_all(lines[5] || ',', '("(?:[^"]|"")*"|[^,]*),', 1))
            ELSE 0 END AS column_count,
        greatest(len(lines) - (lines[-1] = '')::INT - 5, 0) AS row_count
    FROM upload_lines
    WHERE data_type IS NOT NULL AND lines IS NOT NULL
)
SELECT request_id, user_id, CASE WHEN folder IS NULL THEN 'rejected' ELSE 'stored' END AS status,
    folder, column_count, row_count
FROM health_uploads
LEFT JOIN stored USING (request_id)
