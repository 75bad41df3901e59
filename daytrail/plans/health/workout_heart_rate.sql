-- uses: workout_silver, health_silver
SELECT workout.user_id, workout_activity_id, type,
    count(heart_rate_avg_bpm) AS readings, avg(heart_rate_avg_bpm) AS mean_bpm, max(heart_rate_avg_bpm) AS peak_bpm,
    count(*) FILTER (heart_rate_avg_bpm < 110) AS easy_readings,
    count(*) FILTER (heart_rate_avg_bpm >= 110 AND heart_rate_avg_bpm < 140) AS moderate_readings,
    count(*) FILTER (heart_rate_avg_bpm >= 140) AS hard_readings
FROM workout_silver AS workout
LEFT JOIN health_silver AS reading
    ON reading.user_id = workout.user_id AND date_time_pst >= start_pst AND date_time_pst < end_pst
GROUP BY ALL
