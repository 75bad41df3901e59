-- uses: console_play_silver
SELECT user_id, title_id, processed_date, title_name, publisher,
    CASE WHEN total < earlier THEN total ELSE total - earlier END AS seconds_played,
    days_covered,
    total < earlier AS was_reset
FROM (
    SELECT *, play_duration_in_seconds AS total, lag(play_duration_in_seconds) OVER days AS earlier,
        (processed_date - lag(processed_date) OVER days)::INT AS days_covered
    FROM console_play_silver
    WHERE isfinite(play_duration_in_seconds) AND play_duration_in_seconds >= 0
    WINDOW days AS (PARTITION BY user_id, title_id ORDER BY processed_date)
)
WHERE seconds_played > 0
