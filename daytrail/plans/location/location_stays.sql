-- uses: track_steps
SELECT user_id, device_id, min("timestamp") AS arrived_at, max("timestamp") AS left_at,
    (epoch_us(left_at) - epoch_us(arrived_at)) / 1e6 AS seconds,
    count(*) AS points,
    first(latitude ORDER BY horizontal_accuracy NULLS LAST, "timestamp") AS latitude,
    first(longitude ORDER BY horizontal_accuracy NULLS LAST, "timestamp") AS longitude
FROM (
    SELECT *, count(*) FILTER (step_metres > 100 OR step_seconds > 14400)
        OVER (PARTITION BY user_id, device_id ORDER BY "timestamp") AS run
    FROM track_steps
)
GROUP BY user_id, device_id, run
HAVING seconds >= 600
