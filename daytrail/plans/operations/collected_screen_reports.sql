-- uses: screen_time_landing
SELECT * FROM screen_reports WHERE request_id IN (SELECT request_id FROM screen_time_landing WHERE status = 'stored')
