-- uses: location_silver, plays_silver, artist_history_silver, console_play_silver, console_profile_silver
-- uses: code_event_silver, phone_screen_silver, desktop_screen_silver, health_silver, workout_silver
SELECT table_name, day, count(*) AS row_count, coalesce(sum(measure), 0) AS total
FROM (
    SELECT 'location_silver' AS table_name, date AS day, horizontal_accuracy AS measure FROM location_silver
    UNION ALL SELECT 'plays_silver', played_date, popularity FROM plays_silver
    UNION ALL SELECT 'artist_history_silver', start_date_scd, len(genres) FROM artist_history_silver
    UNION ALL SELECT 'console_play_silver', processed_date, play_count FROM console_play_silver
    UNION ALL SELECT 'console_profile_silver', processed_date, trophy_level FROM console_profile_silver
    UNION ALL SELECT 'code_event_silver', date, code_additions FROM code_event_silver
    UNION ALL SELECT 'phone_screen_silver', usage_date::DATE, total_usage_seconds FROM phone_screen_silver
    UNION ALL SELECT 'desktop_screen_silver', usage_date::DATE, total_usage_seconds FROM desktop_screen_silver
    UNION ALL SELECT 'health_silver', activity_date::DATE, active_energy_kcal FROM health_silver
    UNION ALL SELECT 'workout_silver', activity_date::DATE, active_energy_kcal FROM workout_silver
)
GROUP BY table_name, day
