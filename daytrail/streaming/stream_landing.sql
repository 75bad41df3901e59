-- uses: location_landing, screen_time_landing, health_landing
SELECT source, coalesce(folder, 'rejected') AS folder, count(*) AS requests, count(DISTINCT user_id) AS users,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM (
    SELECT 'location_batches' AS source, folder, user_id, received_at
    FROM location_landing JOIN location_batches USING (request_id, user_id)
    UNION ALL
    SELECT 'screen_reports', folder, user_id, received_at
    FROM screen_time_landing JOIN screen_reports USING (request_id, user_id)
    UNION ALL
    SELECT 'health_uploads', folder, user_id, received_at
    FROM health_landing JOIN health_uploads USING (request_id, user_id)
)
GROUP BY ALL
