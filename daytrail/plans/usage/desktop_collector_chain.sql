-- uses: usage_backfill, usage_rollup
SELECT user_id, md5(concat_ws('_', device_id, usage_date, bundle_id)) AS id, device_id,
    usage_date::VARCHAR AS usage_date, bundle_id, string_split(bundle_id, '.')[-1] AS app_name,
    trunc(total_usage_seconds)::BIGINT AS total_usage_seconds, TIMESTAMPTZ '2026-03-02 00:00:00+00' AS updated_at,
    device_name, 'mac' AS device_type
FROM (
    SELECT host_id, user_id, device_id, device_name, usage_date
    FROM usage_backfill JOIN usage_hosts USING (host_id)
    WHERE status = 'sent' AND device_id IS NOT NULL
    QUALIFY host_id = min(host_id) OVER (PARTITION BY user_id, device_id, usage_date)
)
JOIN usage_rollup USING (host_id, usage_date)
WHERE bundle_id IS NOT NULL
QUALIFY device_model = min(device_model) OVER (PARTITION BY host_id, usage_date, bundle_id)
