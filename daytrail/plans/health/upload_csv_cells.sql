-- uses: upload_grid, upload_headers
SELECT request_id, line_no, column_name, user_id, data_type, value
FROM upload_grid
JOIN (SELECT request_id, column_name, min(place) AS place FROM upload_headers GROUP BY ALL) USING (request_id, place)
WHERE line_no > 0 AND value <> '' AND column_name <> ''
