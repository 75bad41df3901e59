-- uses: workout_silver
WITH weeks AS (
    SELECT user_id, type, date_trunc('week', start_pst)::DATE AS week_start, count(*) AS workouts,
        sum(length)::BIGINT AS minutes, sum(distance_km) AS distance_km, sum(active_energy_kcal) AS active_kcal,
        sum(distance_km) FILTER (distance_km > 0) / sum(length / 60) FILTER (distance_km > 0) AS speed_km_hr
    FROM (SELECT *, date_diff('minute', start_pst, end_pst) AS length FROM workout_silver)
    WHERE length > 0
    GROUP BY ALL
)
SELECT this.*, earlier.minutes AS previous_minutes, earlier.speed_km_hr AS previous_speed_km_hr
FROM weeks AS this
LEFT JOIN weeks AS earlier
    ON earlier.user_id = this.user_id AND earlier.type = this.type AND earlier.week_start = this.week_start - 7
