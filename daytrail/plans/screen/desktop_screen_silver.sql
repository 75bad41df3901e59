-- uses: report_fields
WITH newest AS (
    SELECT * FROM report_fields
    WHERE device_type = 'mac' AND updated_at IS NOT NULL AND device_id IS NOT NULL AND stated_day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, device_id, stated_day ORDER BY updated_at DESC, received_at, request_id
    ) = 1
), entries AS (
    SELECT *, stated_day::VARCHAR AS usage_date,
        CASE WHEN json_type(app, '$.bundle_id') = 'VARCHAR' THEN app ->> '$.bundle_id' END AS bundle_id,
        CASE WHEN json_type(app, '$.total_usage_seconds') IS NULL THEN 0
            WHEN json_type(app, '$.total_usage_seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN trunc((app ->> '$.total_usage_seconds')::DOUBLE)::BIGINT END AS total_usage_seconds
    FROM (SELECT *, unnest(apps) AS app, generate_subscripts(apps, 1) AS place FROM newest)
)
SELECT user_id, md5(device_id || '_' || usage_date || '_' || bundle_id) AS id, device_id, usage_date, bundle_id,
    string_split(bundle_id, '.')[-1] AS app_name, total_usage_seconds, updated_at, device_name, device_type
FROM entries
WHERE bundle_id IS NOT NULL AND total_usage_seconds >= 0
QUALIFY row_number() OVER (PARTITION BY request_id, bundle_id ORDER BY place) = 1
