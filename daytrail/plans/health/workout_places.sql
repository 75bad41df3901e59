-- uses: workout_silver, location_silver
SELECT workout.user_id, workout_activity_id, type, started_at, point."timestamp" AS point_time,
    device_id, latitude, longitude, city, formatted_address
FROM (SELECT *, (start_pst + INTERVAL 8 HOUR)::TIMESTAMPTZ AS started_at FROM workout_silver) AS workout
LEFT JOIN location_silver AS point
    ON point.user_id = workout.user_id AND abs(epoch_us(point."timestamp") - epoch_us(started_at)) <= 1800e6
QUALIFY row_number() OVER (
    PARTITION BY workout.user_id, workout_activity_id
    ORDER BY abs(epoch_us(point_time) - epoch_us(started_at)), point_time, device_id
) = 1
