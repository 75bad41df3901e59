-- uses: valid_points, valid_plays, valid_game_totals
SELECT table_name, day, sum(copies)::BIGINT AS rows_in, count(*) AS rows_out,
    rows_in - rows_out AS duplicates_removed, max(copies) AS max_copies
FROM (
    SELECT 'location_silver' AS table_name, date AS day, count(*) AS copies
    FROM valid_points GROUP BY date, user_id, device_id, "timestamp"
    UNION ALL
    SELECT 'plays_silver', played_date, count(*) FROM valid_plays GROUP BY played_date, user_id, play_history_id
    UNION ALL
    SELECT 'console_play_silver', processed_date, count(*)
    FROM valid_game_totals GROUP BY processed_date, user_id, title_id
    UNION ALL
    SELECT 'console_profile_silver', fetched_at::DATE, count(*)
    FROM console_fetches WHERE profile.account_id IS NOT NULL GROUP BY fetched_at::DATE, profile.account_id
)
GROUP BY table_name, day
