-- uses: workout_silver, plays_silver
SELECT type, song_id, min(song_name) AS song_name, count(DISTINCT (user_id, play_history_id)) AS plays,
    count(DISTINCT (user_id, start_pst)) AS workouts, count(DISTINCT user_id) AS users
FROM (SELECT *, played_at::TIMESTAMP - INTERVAL 8 HOUR AS played_pst FROM plays_silver)
JOIN workout_silver USING (user_id)
WHERE played_pst >= start_pst AND played_pst < end_pst
GROUP BY ALL
