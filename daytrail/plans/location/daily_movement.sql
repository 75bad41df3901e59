-- uses: track_steps
SELECT user_id, device_id, date, coalesce(nullif(motion, ''), 'unknown') AS motion,
    count(*) AS legs, sum(step_metres) AS distance_m, sum(step_seconds) AS seconds
FROM track_steps
WHERE step_seconds <= 3600 AND step_metres / step_seconds <= 100
GROUP BY ALL
