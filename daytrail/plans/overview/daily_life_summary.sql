-- uses: daily_movement, health_daily_summary, workout_silver, plays_silver
-- uses: console_daily_playtime, code_event_silver, screen_time_daily
SELECT *
FROM (SELECT user_id, date AS day, sum(distance_m) AS distance_m FROM daily_movement GROUP BY ALL)
FULL JOIN (SELECT user_id, day, steps FROM health_daily_summary) USING (user_id, day)
FULL JOIN (
    SELECT user_id, activity_date::DATE AS day, count(*) AS workouts FROM workout_silver GROUP BY ALL
) USING (user_id, day)
FULL JOIN (
    SELECT user_id, played_date AS day, count(*) AS plays, sum(duration_seconds) AS listening_seconds
    FROM plays_silver GROUP BY ALL
) USING (user_id, day)
FULL JOIN (
    SELECT user_id, processed_date - 1 AS day, sum(seconds_played) AS gaming_seconds
    FROM console_daily_playtime GROUP BY ALL
) USING (user_id, day)
FULL JOIN (
    SELECT user_id, date AS day, count(DISTINCT event_id) AS code_events FROM code_event_silver GROUP BY ALL
) USING (user_id, day)
FULL JOIN (SELECT user_id, day, total_seconds AS screen_seconds FROM screen_time_daily) USING (user_id, day)
