-- uses: upload_headers
SELECT data_type, raw_name, column_name, count(DISTINCT request_id) AS uploads, count(DISTINCT user_id) AS users,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM upload_headers
WHERE raw_name <> ''
GROUP BY ALL
