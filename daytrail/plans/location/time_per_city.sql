-- uses: track_steps
SELECT user_id, date_trunc('week', date)::DATE AS week_start, country, state, city,
    count(*) AS points, count(DISTINCT date) AS days,
    sum(CASE WHEN lasts <= 14400 THEN lasts ELSE 0 END) AS seconds
FROM (
    SELECT *, lead(step_seconds) OVER (PARTITION BY user_id, device_id ORDER BY "timestamp") AS lasts FROM track_steps
)
GROUP BY ALL
