-- uses: report_fields
SELECT user_id, md5(device_id || '_' || usage_date) AS id, device_id, usage_date, total_usage_seconds,
    updated_at, device_name, device_type
FROM (
    SELECT *,
        CASE WHEN day_text <> '' THEN stated_day ELSE updated_at::DATE END::VARCHAR AS usage_date,
        CASE WHEN regexp_full_match(seconds_text, '[+-]?\d+') THEN seconds_text::BIGINT
            ELSE trunc(seconds_number)::BIGINT END AS total_usage_seconds
    FROM report_fields
    WHERE device_type = 'iphone'
)
WHERE updated_at IS NOT NULL AND total_usage_seconds >= 0 AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, id ORDER BY updated_at DESC, received_at, request_id) = 1
