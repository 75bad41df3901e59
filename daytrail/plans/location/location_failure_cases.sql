-- uses: location_documents, location_elements, location_features
SELECT request_id, -1 AS position, 'bad_batch' AS reason, user_id, NULL::DOUBLE AS failure_value
FROM location_documents WHERE json_type(document, '$.locations') IS DISTINCT FROM 'ARRAY'
UNION ALL
SELECT request_id, position, 'bad_coordinates', user_id, NULL
FROM location_elements WHERE NOT coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false)
UNION ALL
SELECT request_id, position, 'null_timestamp', user_id, NULL FROM location_features WHERE "timestamp" IS NULL
UNION ALL
SELECT request_id, position, 'null_device_id', user_id, NULL FROM location_features WHERE device_id IS NULL
UNION ALL
SELECT request_id, position, 'speed_range', user_id, speed FROM location_features WHERE speed < -1
UNION ALL
SELECT request_id, position, 'battery_range', user_id, battery_level
FROM location_features WHERE battery_level NOT BETWEEN 0 AND 1
