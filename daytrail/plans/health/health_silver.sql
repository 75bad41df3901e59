-- uses: health_lines
SELECT * EXCLUDE (request_id, line_no, received_at) FROM health_lines
