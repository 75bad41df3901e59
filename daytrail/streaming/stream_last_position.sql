-- uses: valid_points
SELECT user_id, device_id, "timestamp", latitude, longitude, battery_level, motion,
    max(received_at) OVER device AS last_received_at
FROM valid_points
WINDOW device AS (PARTITION BY user_id, device_id)
QUALIFY row_number() OVER (device ORDER BY "timestamp" DESC, received_at DESC, request_id DESC, position DESC) = 1
