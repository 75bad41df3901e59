-- uses: daily_movement, health_daily_summary, resting_heart_rate_trend
-- uses: screen_time_daily, console_daily_playtime, daily_life_summary
SELECT table_name, day, count(*) AS row_count, coalesce(sum(measure), 0) AS total
FROM (
    SELECT 'daily_movement' AS table_name, date AS day, distance_m AS measure FROM daily_movement
    UNION ALL SELECT 'health_daily_summary', day, steps FROM health_daily_summary
    UNION ALL SELECT 'resting_heart_rate_trend', day, baseline FROM resting_heart_rate_trend
    UNION ALL SELECT 'screen_time_daily', day, week_avg_seconds FROM screen_time_daily
    UNION ALL SELECT 'console_daily_playtime', processed_date, seconds_played FROM console_daily_playtime
    UNION ALL SELECT 'daily_life_summary', day, listening_seconds FROM daily_life_summary
)
GROUP BY table_name, day
