-- uses: health_silver
SELECT user_id, activity_date::DATE AS day, count(*) AS readings,
    sum(step_count_steps) AS steps,
    sum(active_energy_kcal) AS active_kcal,
    sum(apple_exercise_time_min) AS exercise_minutes,
    min(heart_rate_min_bpm) AS min_heart_rate,
    max(heart_rate_max_bpm) AS max_heart_rate,
    avg(heart_rate_avg_bpm) AS avg_heart_rate,
    avg(resting_heart_rate_bpm) AS resting_heart_rate,
    avg(heart_rate_variability_ms) AS hrv_ms
FROM health_silver
GROUP BY ALL
