-- uses: plays_silver
SELECT user_id, min(played_at) AS first_played_at, max(played_at) AS last_played_at,
    count(*) AS plays, count(DISTINCT song_id) AS songs, sum(duration_ms)::BIGINT AS total_ms
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 1800 SECOND) OVER (PARTITION BY user_id ORDER BY played_at) AS session
    FROM (
        SELECT *, played_at - lag(played_at) OVER (PARTITION BY user_id ORDER BY played_at) AS pause
        FROM plays_silver
    )
)
GROUP BY user_id, session
