-- The points that pass validation, repeats included.
-- uses: location_features
SELECT *
FROM location_features
WHERE "timestamp" IS NOT NULL AND device_id IS NOT NULL
    AND coalesce(speed >= -1, true) AND coalesce(battery_level BETWEEN 0 AND 1, true)
