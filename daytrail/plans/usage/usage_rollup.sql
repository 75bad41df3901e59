SELECT session.host_id,
    DATE '2001-01-01' + floor((start_s + 60 * coalesce(utc_offset_minutes, 0)) / 86400)::INT AS usage_date,
    value_string AS bundle_id,
    coalesce(peer.model, 'Mac') AS device_model,
    sum(end_s - start_s) AS total_usage_seconds,
    floor(sum(end_s - start_s) * 100 / 60 + 0.5) / 100 AS total_usage_minutes
FROM (SELECT DISTINCT * FROM usage_sessions) AS session
JOIN usage_hosts USING (host_id)
LEFT JOIN (SELECT host_id, unnest(sources, recursive := true) FROM usage_hosts) AS source
    ON source.host_id = session.host_id AND source.source_no = session.source_no
LEFT JOIN (SELECT host_id, unnest(peers, recursive := true) FROM usage_hosts) AS peer
    ON peer.host_id = session.host_id AND peer.device_id = source.device_id
WHERE stream_name = '/app/usage' AND start_s BETWEEN 0 AND 4e9 AND end_s BETWEEN 0 AND 4e9
GROUP BY ALL
HAVING total_usage_seconds > 0
