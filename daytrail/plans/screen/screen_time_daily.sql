-- uses: phone_screen_silver, desktop_screen_silver
SELECT *, avg(total_seconds) OVER (
    PARTITION BY user_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW
) AS week_avg_seconds
FROM (
    SELECT user_id, usage_date::DATE AS day,
        coalesce(sum(total_usage_seconds) FILTER (device_type = 'iphone'), 0)::BIGINT AS phone_seconds,
        coalesce(sum(total_usage_seconds) FILTER (device_type = 'mac'), 0)::BIGINT AS desktop_seconds,
        sum(total_usage_seconds)::BIGINT AS total_seconds,
        count(DISTINCT (device_type, device_id)) AS devices
    FROM (SELECT * FROM phone_screen_silver UNION ALL BY NAME SELECT * FROM desktop_screen_silver)
    GROUP BY ALL
)
