-- Each point with the seconds and metres since its device's point before, and that point's battery.
-- uses: location_silver
SELECT *,
    (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER track)) / 1e6 AS step_seconds,
    2 * 6371000 * asin(sqrt(
        pow(sin(radians(latitude - lag(latitude) OVER track) / 2), 2)
        + cos(radians(latitude)) * cos(radians(lag(latitude) OVER track))
            * pow(sin(radians(longitude - lag(longitude) OVER track) / 2), 2)
    )) AS step_metres,
    lag(battery_state) OVER track AS earlier_state,
    lag(battery_level) OVER track AS earlier_level
FROM location_silver
WINDOW track AS (PARTITION BY user_id, device_id ORDER BY "timestamp")
