-- uses: lasting_sessions
SELECT TIMESTAMPTZ '2001-01-01 00:00:00+00' + to_hours(floor(start_s / 3600)::BIGINT) AS hour_start,
    value_string AS bundle_id, count(*) AS sessions, sum(end_s - start_s) AS seconds,
    max(end_s - start_s) AS longest_seconds
FROM lasting_sessions
WHERE value_string IS NOT NULL
GROUP BY ALL
