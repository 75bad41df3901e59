-- uses: location_silver
SELECT user_id, device_id, "timestamp", date, latitude, longitude, speed, battery_level, altitude,
    horizontal_accuracy, formatted_address, city
FROM location_silver
