-- uses: workout_silver, code_event_silver, plays_silver
WITH records AS (
    SELECT user_id, 'workout' AS activity, activity_date::DATE AS day FROM workout_silver
    UNION ALL SELECT user_id, 'code', date FROM code_event_silver
    UNION ALL SELECT user_id, 'music', played_date FROM plays_silver
), streaks AS (
    SELECT user_id, activity, min(day) AS first_day, max(day) AS last_day,
        count(DISTINCT day)::INT AS days, count(*) AS records
    FROM (SELECT *, day - (dense_rank() OVER (PARTITION BY user_id, activity ORDER BY day))::INT AS streak FROM records)
    GROUP BY user_id, activity, streak
)
SELECT *, row_number() OVER (PARTITION BY user_id, activity ORDER BY days DESC, last_day DESC) = 1 AS is_longest
FROM streaks
