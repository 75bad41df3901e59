-- uses: usage_rollup
SELECT host_id, usage_date, CASE WHEN count(device_model) > 0 THEN 'sent' ELSE 'empty' END AS status,
    count(device_model) AS app_rows, coalesce(sum(total_usage_seconds), 0) AS total_seconds
FROM (SELECT host_id, processed_dates, DATE '2026-03-02' - unnest(range(1, 31))::INT AS usage_date FROM usage_hosts)
LEFT JOIN usage_rollup USING (host_id, usage_date)
WHERE NOT coalesce(list_contains(processed_dates, usage_date::VARCHAR), false)
GROUP BY host_id, usage_date
