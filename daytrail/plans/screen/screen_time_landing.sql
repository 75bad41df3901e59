-- uses: report_fields
WITH stored AS (
    SELECT request_id, device_type,
        CASE WHEN json_type(doc, '$.usage_date') IS NULL THEN received_at::DATE ELSE stated_day END AS usage_date,
        device_type || '/' || strftime(usage_date, '%Y_%m_%d') AS folder,
        CASE WHEN device_type = 'mac' THEN len(apps) ELSE 1 END AS app_count,
        CASE WHEN device_type = 'mac' THEN coalesce(list_sum([
                (app ->> '$.total_usage_seconds')::DOUBLE FOR app IN apps
                IF json_type(app, '$.total_usage_seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            ]), 0)
            WHEN regexp_full_match(seconds_text, '[+-]?\d+(\.\d+)?') THEN seconds_text::DOUBLE
            ELSE seconds_number END AS total_seconds
    FROM report_fields
    WHERE device_type IS NOT NULL AND usage_date IS NOT NULL
)
SELECT request_id, user_id, CASE WHEN folder IS NULL THEN 'rejected' ELSE 'stored' END AS status,
    device_type, usage_date, folder, app_count, total_seconds
FROM screen_reports
LEFT JOIN stored USING (request_id)
